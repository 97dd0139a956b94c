"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that look back from a cutoff take a `snapshot`. Jobs that write output take a `work_dir`,
which defaults to a directory under `spark.checkpoint.dir`. Each module has a companion
`<module>_sql.py` with an independent DuckDB SQL reference implementation to test against.
"""
