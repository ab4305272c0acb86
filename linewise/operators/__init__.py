"""Generic DataFrame transformations that work with arbitrary key columns.

Order-dependent operators take an ``Ordering`` (see ``blocks``). None of them requires all rows of
a key to be processed in a single task.
"""
