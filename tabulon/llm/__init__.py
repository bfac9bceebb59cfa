"""Operators that prepare text corpora for training language models, and their jobs.

Each module holds one operator over DataFrames; ``jobs`` applies them to stored tables. Nothing
else in the library imports this package.
"""
