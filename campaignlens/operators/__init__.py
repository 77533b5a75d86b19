"""Operators: functions from DataFrames to DataFrames (or to a table change) that do the work of each job."""
