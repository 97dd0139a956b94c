"""Input tables merged with delivered files. The base tables are never modified."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from eventfeat.functions import is_in
from eventfeat.operators.events import last_event
from eventfeat.session import run_concurrently
from eventfeat.snapshot import Snapshot
from eventfeat.sources.commits import CommitLog
from eventfeat.sources.deliveries import (
    CONTENT_DIGESTS,
    DELIVERY_ORDER,
    QUARANTINE,
    get_accepted_rows,
    get_rejected_lines,
    stage_parsed_lines,
    find_new_digests,
)
from eventfeat.sources.folders import Location, short_digest
from eventfeat.sources.inputs import InputCatalog
from eventfeat.sources.schemas import EVENT_TIME_COLUMNS, FEEDS, LOAN_SUMS
from eventfeat.sources.scratch import scratch_space

APPLIED_FILES = "files"


class UpdatedInputCatalog(InputCatalog):
    """Catalog that merges the base tables with the delivered rows stored in `folder`.

    Events are appended, with files deduplicated by content within each feed. User records and
    loan totals are upserted, keeping the latest delivery; all delivered totals are assigned to
    `label_month`. Results do not depend on how the files were split across runs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: Location, label_month: int
    ) -> None:
        super().__init__(spark, data_dir)
        self.delivered = CommitLog(folder)
        self._label_month = label_month

    def apply(self, files: DataFrame) -> None:
        """Ingest new files and quarantine their invalid lines in a single commit."""
        log = self.delivered
        if log.has(APPLIED_FILES):
            files = files.join(log.read_all(APPLIED_FILES), "file_id", "left_anti")
            if files.isEmpty():
                return
        event_files = files.filter(is_in("feed", EVENT_TIME_COLUMNS))
        prefixed_files = event_files.withColumn(
            "csv_text", concat_ws(" ", "feed", "csv_text")
        )
        changed_by = dict(log.facts.get("changed_by", {}))

        with scratch_space(self.spark) as scratch, log.commit(
            changed_by=changed_by
        ) as txn:
            lines = stage_parsed_lines(scratch, files, keep=["delivered_at"])
            log.append(txn, files.select("file_id"), APPLIED_FILES)
            log.append(txn, find_new_digests(prefixed_files, log), CONTENT_DIGESTS)
            txn.write(get_rejected_lines(lines), QUARANTINE)

            def load_feed(feed: str) -> None:
                accepted_df = get_accepted_rows(lines, feed, DELIVERY_ORDER)
                if feed in EVENT_TIME_COLUMNS:
                    accepted_df = accepted_df.join(
                        txn.read(CONTENT_DIGESTS), "file_id", "left_semi"
                    )
                txn.write(accepted_df, feed)
                if not txn.read(feed).isEmpty():
                    changed_by[feed] = txn.folder.path

            run_concurrently(self.spark, [partial(load_feed, feed) for feed in FEEDS])

    def table(self, name: str, *snapshots: Snapshot) -> DataFrame:
        base_df = super().table(name, *snapshots)
        if name not in self._changed_by:
            return base_df
        updates_df = self.delivered.read_all(name)
        if name == LOAN_SUMS:
            updates_df = updates_df.withColumn("loan_month", lit(self._label_month))
        if name not in EVENT_TIME_COLUMNS:
            updates_df = last_event(
                updates_df, "uid", [*DELIVERY_ORDER, *base_df.columns[1:]]
            )
            base_df = base_df.join(updates_df, "uid", "left_anti")
        return base_df.unionByName(updates_df.select(*base_df.columns))

    def versions(self, *names: str) -> dict[str, str]:
        """Return table versions. Unchanged tables keep theirs, so saved features stay valid."""
        changed_by = self._changed_by
        return {
            name: (
                short_digest(version + changed_by[name])
                if name in changed_by
                else version
            )
            for name, version in super().versions(*names).items()
        }

    @property
    def _changed_by(self) -> dict[str, str]:
        """Map each feed with delivered rows to the latest commit that added rows to it."""
        return self.delivered.facts.get("changed_by", {})
