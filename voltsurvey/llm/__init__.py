"""Operators that prepare text for training language models.

Every operator takes a DataFrame with an id and a text column and returns a
DataFrame with only its own columns, so extra input columns, whatever their
names, never clash with what it adds.  Rows without a text count as empty.
"""
