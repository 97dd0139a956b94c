"""Temporary staging tables that are reused within a job step and deleted when it ends."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventfeat.sources.folders import Location, generate_unique_name, resolve_work_dir


@dataclass(frozen=True)
class ScratchStore:
    """Staging tables that survive executor loss like checkpoints, but also support scan pruning."""

    folder: Location

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize `df` as Parquet. The result is readable until the scratch space is closed."""
        table_dir = self.folder / generate_unique_name()
        df.write.partitionBy(*partition_by).parquet(table_dir.path)
        staged_df = df.sparkSession.read.schema(df.schema).parquet(table_dir.pattern)
        return staged_df.select(*df.columns)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchStore]:
    """Yield a temporary store under the cluster's shared directory and delete it on exit.

    Cleanup does not rely on Spark's ContextCleaner, so long-running streams do not leak files.
    """
    with (resolve_work_dir(spark, None) / "scratch").temporary_subfolder() as temp_dir:
        yield ScratchStore(temp_dir)
