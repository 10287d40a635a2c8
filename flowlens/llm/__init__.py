"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames and returns a DataFrame; ``queries`` binds them to the tables in a
data directory. Nothing else in the library depends on this package.
"""
