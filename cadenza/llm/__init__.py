"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the query that
applies it to the store's ``documents`` or ``pages`` table. Nothing else in
the library imports this package.
"""
