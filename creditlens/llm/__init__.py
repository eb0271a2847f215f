"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; `queries` applies the operators to
the tables of a data folder.  Nothing outside this package imports it.
"""
