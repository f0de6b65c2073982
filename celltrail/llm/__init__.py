"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Each operator takes DataFrames and returns one;
`queries` applies them to the tables in a directory.
"""
