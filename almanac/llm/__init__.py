"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; the functions ending in ``_at``
apply one operator to a whole table of a data folder.
"""
