"""Table builders: pure functions from DataFrames to a DataFrame."""
