"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, where it has one,
the named query that applies it to a whole table.  Nothing else in the library
imports this package.
"""
