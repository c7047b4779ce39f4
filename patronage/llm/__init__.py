"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and the report that applies it to
a folder of tables.  Operators keep the columns they are given and add their
own; a column of the same name that the input already has is replaced.
"""
