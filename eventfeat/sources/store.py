"""A persistent cache that reuses results for as long as they are valid."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

import eventfeat
from eventfeat.sources.commits import Commit, CommitConflict, CommitLog, PendingCommit
from eventfeat.sources.folders import Location, short_digest

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredResult(Commit):
    """A stored result, with the digest of its definition and whether it was a cache hit."""

    version: str
    reused: bool


class ResultStore:
    """A cache of results stored under `<root>/<name>/<definition digest>`.

    A definition lists everything a result depends on: cutoff, settings and input versions. The
    library version is always included. Changing any of these changes the directory, so a stale
    result is never returned.
    """

    def __init__(self, root: Location) -> None:
        self.root = root

    def fetch(
        self,
        name: str,
        definition: Mapping[str, Any],
        write_fn: Callable[[PendingCommit], None],
    ) -> StoredResult:
        """Return the stored result for `definition`, calling `write_fn` on a cache miss."""
        definition_json = json.dumps(
            {"library": eventfeat.__version__, **definition},
            sort_keys=True,
            default=str,
        )
        version = short_digest(definition_json)
        commit_log = CommitLog(self.root / name / version)
        cache_hit = commit_log.latest is not None
        if not cache_hit:
            try:
                with commit_log.commit(
                    definition=json.loads(definition_json)
                ) as pending_commit:
                    write_fn(pending_commit)
            except CommitConflict:
                # A concurrent run committed the same result, so reload the log and use that commit.
                commit_log = CommitLog(commit_log.folder)
        log.info(
            "%s %s: %s",
            "reused" if cache_hit else "saved",
            name,
            commit_log.latest.folder.path,
        )
        return StoredResult(commit_log.latest.folder, version, cache_hit)

    def table(
        self,
        name: str,
        definition: Mapping[str, Any],
        build_fn: Callable[[], DataFrame],
    ) -> StoredResult:
        """Fetch a single-table result, calling `build_fn` on a cache miss."""
        return self.fetch(
            name, definition, lambda pending_commit: pending_commit.write(build_fn())
        )
