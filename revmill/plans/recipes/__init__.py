"""Single-step extracts over the source tables.

Each recipe demonstrates one transformation used in the reports and is a starting point for
writing a new report. All recipes take a SparkSession and the directory of the source tables.
"""
