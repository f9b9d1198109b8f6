"""Distributed operations on vector DataFrames with `id` and `features` columns."""
