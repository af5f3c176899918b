"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame
with its own general interface, and a ``run_*`` function that applies it to
the tables of a folder and returns a compact, checkable digest of the result.
"""
