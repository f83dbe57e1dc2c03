"""Transformations that turn raw logs into advertising profiles.

Each transformation takes DataFrames and returns a DataFrame. Many accept ``by``: extra grouping
columns, such as ``as_of``, that let several runs share one pass over the data.
"""
