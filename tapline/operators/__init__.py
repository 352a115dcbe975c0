"""The model's jobs, as functions from DataFrames to DataFrames."""
