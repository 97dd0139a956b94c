"""Streaming ingestion of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfeat.functions import literal
from eventfeat.sources.commits import CommitLog
from eventfeat.sources.deliveries import (
    CONTENT_DIGESTS,
    QUARANTINE,
    get_accepted_rows,
    get_rejected_lines,
    stage_parsed_lines,
    find_new_digests,
)
from eventfeat.sources.folders import resolve_job_dir
from eventfeat.sources.inputs import InputCatalog
from eventfeat.sources.schemas import CLICKS, DELIVERIES
from eventfeat.sources.scratch import scratch_space
from eventfeat.streaming.runner import FILES_PER_BATCH, process_available_batches


def stream_click_csv_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append click files to a typed table, deduplicating by content and quarantining bad lines."""
    log = CommitLog(resolve_job_dir(spark, work_dir, "stream_click_csv_load"))
    load_feed(
        InputCatalog(spark, data_dir).stream(DELIVERIES, files_per_batch), CLICKS, log
    )
    return log.read_all(CLICKS)


def load_feed(deliveries: DataFrame, feed: str, log: CommitLog) -> None:
    """Load one feed's files from a stream into the `feed` and `QUARANTINE` tables of `log`.

    Each batch commits its rows, rejected lines and content digests atomically. Digests never
    expire, so a duplicate file is detected no matter how long after the original it arrives.
    """

    def commit_batch(files: DataFrame, batch_id: int) -> None:
        with (
            scratch_space(files.sparkSession) as scratch,
            log.commit(batch_id=batch_id) as txn,
        ):
            log.append(txn, find_new_digests(files, log), CONTENT_DIGESTS)
            new_files = files.join(txn.read(CONTENT_DIGESTS), "file_id", "left_semi")
            lines = stage_parsed_lines(scratch, new_files, [feed])
            txn.write(get_accepted_rows(lines, feed), feed)
            txn.write(get_rejected_lines(lines), QUARANTINE)

    process_available_batches(
        deliveries.filter(f"feed = {literal(feed)}"), log, commit_batch
    )
