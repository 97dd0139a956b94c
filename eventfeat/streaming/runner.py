"""Write a stream to a persisted table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventfeat.operators.reshape import create_literal_table
from eventfeat.sources.commits import CommitLog
from eventfeat.sources.keyed_table import KeyedTable

FILES_PER_BATCH = 10_000
BEFORE_FIRST_BATCH = -1

# Without a watermark, state is as large as the result, so it is kept on disk and not on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available_batches(
    stream: DataFrame, log: CommitLog, commit_batch: Callable[[DataFrame, int], None]
) -> None:
    """Run `commit_batch` on each available batch; it must commit to `log` with `batch_id` metadata.

    On restart, Spark replays the last batch unless it was recorded as complete. Checking the log
    for that batch makes the replay idempotent. The checkpoint is stored alongside the log.
    """

    def commit_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > log.facts.get("batch_id", BEFORE_FIRST_BATCH):
            commit_batch(batch_df, batch_id)
        else:
            # A replayed batch must still run, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()

    with _use_session_defaults(stream.sparkSession, STATE_DEFAULTS):
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(commit_if_new)
            .option("checkpointLocation", (log.folder / "progress").path)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if log.latest is None:
        # No files have arrived yet. Commit an empty batch so the tables exist and can be read.
        schema = ", ".join(f"{name} {dtype}" for name, dtype in stream.dtypes)
        commit_batch(
            create_literal_table(stream.sparkSession, schema, []), BEFORE_FIRST_BATCH
        )


def upsert_streaming_aggregate(aggregate_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert the updated rows of a streaming aggregate into `table` and return its contents."""
    process_available_batches(
        aggregate_df,
        table.log,
        lambda df, batch_id: table.upsert(df, batch_id=batch_id),
    )
    return table.read()


@contextmanager
def _use_session_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query keeps its startup config."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
