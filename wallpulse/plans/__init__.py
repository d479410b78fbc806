"""The reports, as functions from DataFrames to DataFrames."""
