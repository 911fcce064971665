"""DataFrame operators: plain functions from DataFrames to DataFrames, usable with ``df.transform``."""
