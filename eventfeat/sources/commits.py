"""Atomic writes on plain directories.

Each write goes to a new numbered subdirectory and is committed once its `_commit.json` marker,
written last, exists. Output from an interrupted run has no marker and is never read. Because no
directory is renamed, this also holds on object stores.

A commit log expects a single writer. If two writers overlap, the slower one fails instead of
committing, although simultaneous commits can go undetected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventfeat.sources.folders import Location, generate_unique_name

RECORD = "_commit.json"
ROWS = "rows"

# Compaction threshold: the approximate maximum number of directories in an append-only table.
MAX_PARTS = 16


class CommitConflict(RuntimeError):
    """Raised when another run has committed to the log since this run opened it."""


@dataclass
class PendingCommit:
    """An uncommitted write: tables in subdirectories, plus commit metadata in `facts`."""

    folder: Location
    facts: dict[str, Any]
    schemas: dict[str, Any] = field(default_factory=dict)

    def write(
        self, df: DataFrame, table: str = ROWS, partition_by: Sequence[str] = ()
    ) -> None:
        df.write.partitionBy(*partition_by).parquet((self.folder / table).path)
        self.schemas[table] = df.schema.jsonValue()

    def read(self, table: str = ROWS) -> DataFrame:
        """Read back an uncommitted table so downstream tables can use it without recomputation."""
        return _read_parquet([self.folder / table], self.schemas[table])


@dataclass(frozen=True)
class Commit:
    """A committed write."""

    folder: Location

    @property
    def facts(self) -> dict[str, Any]:
        return self.record["facts"]

    @cached_property
    def record(self) -> dict[str, Any]:
        return (self.folder / RECORD).read_json()

    def has(self, table: str) -> bool:
        return table in self.record["schemas"]

    def read(self, table: str = ROWS) -> DataFrame:
        return _read_parquet([self.folder / table], self.record["schemas"][table])


class CommitLog:
    """The commits in a directory, oldest first."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.commits = [
            Commit(folder / name) for name in folder.subfolders_with(RECORD)
        ]

    @property
    def latest(self) -> Commit | None:
        return self.commits[-1] if self.commits else None

    @property
    def facts(self) -> dict[str, Any]:
        """The latest commit's metadata, or an empty dict if there are no commits."""
        return self.latest.facts if self.latest else {}

    @contextmanager
    def commit(self, **facts: Any) -> Iterator[PendingCommit]:
        """Yield a pending commit and finalize it if the block exits without an error."""
        version = f"{self._next_number():08d}"
        pending_commit = PendingCommit(
            self.folder / f"{version}-{generate_unique_name()}", facts
        )
        yield pending_commit
        if self.folder.subfolders_with(RECORD, matching=f"{version}-*"):
            raise CommitConflict(
                f"another run has written to {self.folder.path}; run again"
            )
        (pending_commit.folder / RECORD).write_json(
            {"facts": pending_commit.facts, "schemas": pending_commit.schemas}
        )
        self.commits.append(Commit(pending_commit.folder))

    def has(self, table: str) -> bool:
        return any(commit.has(table) for commit in reversed(self.commits))

    def read_all(self, table: str = ROWS) -> DataFrame:
        """Read the append-only `table` across all commits in a single scan."""
        parts = list(self._parts(table))
        if not parts:
            raise FileNotFoundError(f"no {table} have been saved in {self.folder.path}")
        latest_commit, name = parts[0]
        folders = [commit.folder / name for commit, name in reversed(parts)]
        return _read_parquet(folders, latest_commit.record["schemas"][name])

    def append(self, pending_commit: PendingCommit, df: DataFrame, table: str) -> None:
        """Append rows to a table that every run reads, compacting it periodically.

        Once the table has `MAX_PARTS` parts, a compacted copy of them is also written to the
        pending commit. Readers then skip all older commits.
        """
        pending_commit.write(df, table)
        if len(list(self._parts(table))) >= MAX_PARTS:
            pending_commit.write(self.read_all(table), _previous_table_key(table))

    def _parts(self, table: str) -> Iterator[tuple[Commit, str]]:
        """Yield the (commit, subdirectory) pairs that make up the table, newest first."""
        for commit in reversed(self.commits):
            if commit.has(table):
                yield commit, table
            if commit.has(_previous_table_key(table)):
                yield commit, _previous_table_key(table)
                return

    def _next_number(self) -> int:
        if self.latest is None:
            return 1
        return int(self.latest.folder.path.rsplit("/", 1)[1].split("-")[0]) + 1


def _previous_table_key(table: str) -> str:
    return f"earlier_{table}"


def _read_parquet(
    folders: Sequence[Location], schema_json: dict[str, Any]
) -> DataFrame:
    schema = StructType.fromJson(schema_json)
    reader = folders[0].spark.read.schema(schema)
    return reader.parquet(*[folder.pattern for folder in folders])
