"""The reports and jobs, one package per subject.

In every package, ``reports.py`` holds the entry points, which take a session and the folder of
the source tables. The other modules are functions from DataFrames to a DataFrame.
"""
