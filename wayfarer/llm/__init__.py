"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface (any table with an id
and a text column) and a job that applies it to a whole ``documents`` table.
Nothing else in the library imports this package.
"""
