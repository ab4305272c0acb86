"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this package. ``jobs`` applies each operator to the tables
in a data directory.
"""
