"""Spark ML prediction and clustering models, with evaluation on holdout months."""
