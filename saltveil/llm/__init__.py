"""Operators that prepare text corpora for training language models.

Each module is one operator over DataFrames. Text columns may hold NULLs, empty
and very long texts; operators read only the columns they are told to, so other
columns of the same names never clash.
"""
