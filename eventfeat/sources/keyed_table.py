"""A persisted table with one row per key that supports upserts and deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from eventfeat.functions import Sql
from eventfeat.operators.reshape import union_labelled
from eventfeat.sources.commits import ROWS, Commit, CommitLog
from eventfeat.sources.folders import Location

CHANGES = "changes"
DELETED = "is_deleted"
MAX_PENDING_CHANGE_SETS = 16


class KeyedTable:
    """A merge-on-read table: a base table plus subsequent change sets. Keys must not be null.

    An upsert writes only the changed rows, and readers merge them with the base. Once
    `max_pending` change sets have accumulated, the next upsert also compacts them into a new base.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        max_pending: int = MAX_PENDING_CHANGE_SETS,
    ) -> None:
        self.log = CommitLog(folder)
        self.keys = list(keys)
        self._max_pending = max_pending

    @property
    def exists(self) -> bool:
        return self.log.latest is not None

    def read(self) -> DataFrame:
        """Return the current rows, with all change sets applied."""
        base_commit, change_commits = self._live_commits()
        return self._apply(
            base_commit.read(), [commit.read(CHANGES) for commit in change_commits]
        )

    def lookup(self, keys_df: DataFrame, key_filter: Sql = "true") -> DataFrame:
        """Return the current rows for the keys in `keys_df`, pruning the scan with `key_filter`."""
        base_commit, change_commits = self._live_commits()
        version_dfs = [
            base_commit.read(),
            *(commit.read(CHANGES) for commit in change_commits),
        ]
        matched_df = (
            _numbered(version_dfs)
            .filter(key_filter)
            .join(keys_df, self.keys, "left_semi")
        )
        return _drop_tombstones(self._newest(matched_df)).select(
            *version_dfs[0].columns
        )

    def upsert(
        self,
        changes_df: DataFrame,
        alongside: Mapping[str, DataFrame] | None = None,
        **facts: Any,
    ) -> None:
        """Insert or replace one row per key, creating the table if it does not exist.

        A row whose optional `DELETED` column is true deletes its key. The `alongside` tables and
        `facts` metadata are written in the same commit, so they can track what has been applied.
        """
        with self.log.commit(**facts) as pending_commit:
            for name, df in (alongside or {}).items():
                self.log.append(pending_commit, df, name)
            if not self.exists:
                pending_commit.write(_drop_tombstones(changes_df))
                return
            pending_commit.write(changes_df, CHANGES)
            if len(self._live_commits()[1]) >= self._max_pending:
                compacted_df = self._apply(self.read(), [pending_commit.read(CHANGES)])
                pending_commit.write(compacted_df.sortWithinPartitions(*self.keys))

    def _live_commits(self) -> tuple[Commit, list[Commit]]:
        commits = self.log.commits
        for index in reversed(range(len(commits))):
            if commits[index].has(ROWS):
                return commits[index], commits[index + 1 :]
        raise FileNotFoundError(f"nothing has been saved in {self.log.folder.path}")

    def _apply(self, base_df: DataFrame, change_sets: Sequence[DataFrame]) -> DataFrame:
        if not change_sets:
            return base_df
        latest_df = (
            change_sets[0]
            if len(change_sets) == 1
            else self._newest(_numbered(change_sets))
        )
        unchanged_df = base_df.join(latest_df, self.keys, "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(
            _drop_tombstones(latest_df).select(*base_df.columns)
        )

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        # Each key has at most one row per version, so there are no ties.
        window_spec = f"PARTITION BY {', '.join(self.keys)} ORDER BY table_version DESC"
        ranked_df = versioned_df.selectExpr(
            "*", f"row_number() OVER ({window_spec}) AS recency"
        )
        return ranked_df.filter("recency = 1")


def _numbered(version_dfs: Sequence[DataFrame]) -> DataFrame:
    return union_labelled(dict(enumerate(version_dfs)), "table_version")


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    if DELETED not in changes_df.columns:
        return changes_df
    return changes_df.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)
