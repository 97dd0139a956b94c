"""Multi-month jobs: monthly activity, snapshot backfill and snapshot roll-forward."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventfeat.features.activity import monthly_activity, compute_snapshot_totals
from eventfeat.features.orders import order_features
from eventfeat.snapshot import DEFAULT_SNAPSHOT, Snapshot
from eventfeat.sources.folders import resolve_job_dir
from eventfeat.sources.inputs import InputCatalog
from eventfeat.sources.keyed_table import CHANGES, DELETED, KeyedTable
from eventfeat.sources.partitioned_table import PartitionedTable
from eventfeat.sources.schemas import CLICKS, LOANS, ORDERS, USERS

# Default backfill cutoffs, as month offsets from the training cutoff.
BACKFILL_MONTHS = (-2, -1, 0, 1)


def user_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans, clicks and orders into one row per user and month."""
    return monthly_activity(
        *map(InputCatalog(spark, data_dir).table, (LOANS, CLICKS, ORDERS))
    )


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
    cutoffs: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill each user's totals and next-month label at several cutoffs, reading each log once.

    The logs are assumed complete through the end of `snapshot`'s label month; later labels are
    null. Overwrites only the partitions for `cutoffs` and returns all saved snapshots.
    """
    cutoffs = sorted(
        set(cutoffs or [snapshot.shifted(offset).cutoff for offset in BACKFILL_MONTHS])
    )
    inputs = InputCatalog(spark, data_dir)
    snapshots = [Snapshot(cutoff, snapshot.months) for cutoff in cutoffs]
    totals = compute_snapshot_totals(
        inputs.table(USERS),
        inputs.table(LOANS, *[as_of.with_label_month for as_of in snapshots]),
        inputs.table(CLICKS, *snapshots),
        inputs.table(ORDERS, *snapshots),
        snapshots,
        observed_until=snapshot.label_month.cutoff,
    )
    table = PartitionedTable(
        resolve_job_dir(spark, work_dir, "snapshot_backfill"), "cutoff"
    )
    table.replace(totals, cutoffs)
    return table.read()


def monthly_snapshot_roll(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Roll the saved order features forward to the month after `snapshot` and return the changes.

    The table is initialized at `snapshot` if it does not exist. Each user's `outcome` is
    `inserted`, `updated` or `deleted`. Rerunning on the same input writes nothing.
    """
    inputs = InputCatalog(spark, data_dir)
    target = snapshot.shifted(1)
    # Rolling forward changes every row, so don't let pending change sets accumulate.
    table = KeyedTable(
        resolve_job_dir(spark, work_dir, "monthly_snapshot_roll"),
        ["uid"],
        max_pending=1,
    )

    def build_metadata(as_of: Snapshot) -> dict[str, object]:
        return {
            "cutoff": str(as_of.cutoff),
            "months": as_of.months,
            "inputs": inputs.versions(ORDERS),
        }

    def build_features(as_of: Snapshot) -> DataFrame:
        return order_features(inputs.table(ORDERS, as_of), as_of)

    if not table.exists:
        table.upsert(build_features(snapshot), **build_metadata(snapshot))
    if table.log.facts != build_metadata(target) or not table.log.latest.has(CHANGES):
        table.upsert(
            _compute_change_set(table.read(), build_features(target)),
            **build_metadata(target),
        )
    return table.log.latest.read(CHANGES).drop(DELETED)


def _compute_change_set(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the upserts and deletes, keyed by `uid`, that turn `old_df` into `new_df`."""
    before = old_df.selectExpr("uid", "true AS before")
    after = new_df.selectExpr("*", "true AS after")
    outcome_expr = (
        "if(isnull(before), 'inserted', if(isnull(after), 'deleted', 'updated'))"
    )
    return before.join(after, "uid", "full").selectExpr(
        "uid",
        f"{outcome_expr} AS outcome",
        *new_df.columns[1:],
        f"isnull(after) AS {DELETED}",
    )
