"""Batch full-text search for DataFrames of requests."""
