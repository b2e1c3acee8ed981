"""The named jobs, each a function from DataFrames to a DataFrame."""
