"""Distributed analysis operators: each takes and returns lazy DataFrames."""
