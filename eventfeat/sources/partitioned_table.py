"""A persisted table that supports overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from eventfeat.functions import is_in
from eventfeat.operators.reshape import union_all
from eventfeat.sources.commits import CommitLog
from eventfeat.sources.folders import Location


class PartitionedTable:
    """A table partitioned by `column`, reading each partition from the last commit to write it."""

    def __init__(self, folder: Location, partition_col: str) -> None:
        self.log = CommitLog(folder)
        self.column = partition_col

    def replace(self, df: DataFrame, partitions: Iterable[object]) -> None:
        """Overwrite the listed partitions with `df`, leaving all others unchanged."""
        partition_values = sorted(map(str, partitions))
        with self.log.commit(
            partitions=partition_values, columns=df.columns
        ) as pending_commit:
            pending_commit.write(df, partition_by=[self.column])

    def read(self) -> DataFrame:
        """Return the current rows, using partition pruning to skip superseded partitions."""
        if self.log.latest is None:
            raise FileNotFoundError(f"nothing has been saved in {self.log.folder.path}")
        dfs, seen_partitions = [], set()
        for commit in reversed(self.log.commits):
            active_partitions = sorted(
                set(commit.facts["partitions"]) - seen_partitions
            )
            if active_partitions:
                dfs.append(
                    commit.read().filter(
                        is_in(f"string({self.column})", active_partitions)
                    )
                )
                seen_partitions.update(active_partitions)
        return union_all(dfs).select(*self.log.facts["columns"])
