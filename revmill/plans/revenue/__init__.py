"""Subscription analytics over the full billing history: growth, retention and feature adoption."""
