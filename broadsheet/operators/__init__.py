"""Operators that take and return DataFrames, so that they chain with ``DataFrame.transform``."""
