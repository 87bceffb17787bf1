"""Batch jobs that take DataFrames and output locations, independent of the directory layout."""
