"""Input readers and result storage.

Results are stored in write-once Parquet directories. Their files are never deleted or overwritten,
so a failed or repeated run cannot corrupt a table for concurrent readers.
"""
