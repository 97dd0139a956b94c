"""Click log jobs: event ordering, code vocabularies and individual feature groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfeat.features import clicks, select_feature_groups
from eventfeat.features.tables import FeatureTables
from eventfeat.features.vocabulary import count_clicks_by_code, fit_vocabulary
from eventfeat.operators.events import last_event
from eventfeat.operators.ranking import add_row_number_by_key
from eventfeat.session import checkpoint
from eventfeat.snapshot import DEFAULT_SNAPSHOT, Snapshot
from eventfeat.sources.commits import CommitLog
from eventfeat.sources.folders import resolve_job_dir
from eventfeat.sources.inputs import read_table
from eventfeat.sources.schemas import CLICKS

CLICK_ORDER = ("click_time", "pid", "param")


def click_timeline(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the full click log sorted by user and time, with a 1-based row number per user."""
    commit_log = CommitLog(resolve_job_dir(spark, work_dir, "click_timeline"))
    with commit_log.commit() as transaction:
        transaction.write(
            add_row_number_by_key(
                read_table(spark, data_dir, CLICKS), "uid", CLICK_ORDER
            )
        )
    return commit_log.latest.read()


def last_click(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Return each user's latest historical click, breaking ties by highest page, then parameter."""
    history = read_table(spark, data_dir, CLICKS, snapshot).filter(
        snapshot.in_history("click_time")
    )
    return last_event(history, "uid", CLICK_ORDER)


def click_vocabulary(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Save the training vocabulary and report which codes are new or missing a month later.

    `pos` is the code's index in its field's vocabulary, or null for codes unseen in training.
    """
    tables = FeatureTables.open(spark, data_dir, work_dir)
    click_log = tables.inputs.table(CLICKS, snapshot, snapshot.shifted(1))
    counts = checkpoint(
        count_clicks_by_code(
            click_log, train_clicks=snapshot, score_clicks=snapshot.shifted(1)
        )
    )
    tables.vocabulary(snapshot, counts.filter("train_clicks > 0"))
    vocab_rank = "count_if(train_clicks > 0) OVER (PARTITION BY field ORDER BY code)"
    pos = f"if(train_clicks > 0, int({vocab_rank}) - 1, NULL)"
    return counts.selectExpr(
        "field", "code", f"{pos} AS pos", "train_clicks", "score_clicks"
    )


def click_category_shares(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute per-user page and parameter shares a month after `snapshot`, using its vocabulary."""
    click_log = read_table(spark, data_dir, CLICKS, snapshot, snapshot.shifted(1))
    return clicks.code_shares_long(
        click_log, snapshot.shifted(1), fit_vocabulary(click_log, snapshot)
    )


def click_cadence(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute each user's click cadence, including the legacy variant that older models expect."""
    summary = _build_click_summary(spark, data_dir, snapshot)
    return select_feature_groups(
        summary, clicks.cadence(snapshot), clicks.legacy_cadence(snapshot)
    )


def click_hour_profile(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute each user's click count and share in six time-of-day buckets."""
    return select_feature_groups(
        _build_click_summary(spark, data_dir, snapshot), clicks.hour_profile()
    )


def click_month_stats(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute statistics of each user's monthly click counts, excluding months with no clicks."""
    return select_feature_groups(
        _build_click_summary(spark, data_dir, snapshot), clicks.month_stats(snapshot)
    )


def click_recency(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute each user's recency-weighted click count."""
    return select_feature_groups(
        _build_click_summary(spark, data_dir, snapshot), clicks.recency()
    )


def _build_click_summary(
    spark: SparkSession, data_dir: str, snapshot: Snapshot
) -> DataFrame:
    return clicks.summarize_clicks(
        read_table(spark, data_dir, CLICKS, snapshot), snapshot
    )
