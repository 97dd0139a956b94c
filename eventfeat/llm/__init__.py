"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame. Documents have an integer `doc_id` and a
`text` column; other columns are ignored or passed through, regardless of name. `jobs` applies the
operators to the tables in a data directory. Nothing outside this package depends on it.
"""
