"""Analyses of the activity log and employee records beyond the six standard reports.

Each analysis takes DataFrames and returns a DataFrame. Most are lazy. Those that iterate or reuse
an intermediate result eagerly materialize it in the shared directory.
"""
