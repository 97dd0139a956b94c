"""Generic DataFrame transformations with no lending-specific logic.

Each stays exact and distributed under data skew, when one key or value accounts for most rows.
Column names are interpolated into Spark SQL, so they must be plain identifiers.
"""
