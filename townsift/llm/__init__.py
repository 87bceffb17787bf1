"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise,
operators preserve all input rows and columns, and an output column overwrites any input column of the
same name. Nothing else in the library depends on this package.
"""
