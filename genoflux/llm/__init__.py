"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator over DataFrames and the job that applies it to the tables of
a folder. Nothing outside this subpackage imports it.
"""
