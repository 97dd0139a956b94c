"""Build the full data profiling report for the input tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventfeat.operators.reshape import unpivot_measures, union_labelled
from eventfeat.plans.profile import distributions, labels, overview, reconciliation
from eventfeat.plans.profile.tallies import CachedProfileCounts
from eventfeat.session import checkpoint, run_concurrently
from eventfeat.snapshot import DEFAULT_SNAPSHOT, Snapshot
from eventfeat.sources.commits import PendingCommit
from eventfeat.sources.folders import resolve_work_dir
from eventfeat.sources.inputs import InputCatalog
from eventfeat.sources.schemas import FEEDS
from eventfeat.sources.store import ResultStore

# The key columns that identify a row in each report section.
SUBJECTS = {
    "columns": ["table_name", "column_name", "data_type"],
    "measures": ["table_name", "column_name"],
    "activity": ["table_name"],
    "frequencies": ["field", "code"],
    "busiest_users": ["table_name", "uid"],
    "monthly_borrowers": ["month_start"],
    "histograms": ["series", "bin"],
    "daily_activations": ["bin"],
    "label_normality": [],
    "label_keys": [],
    "label_density": ["point"],
    "label_outliers": [],
    "reconciliation": [],
    "reconciliation_gaps": ["series", "bin"],
    "mask_bases": ["base"],
    "limit_use": ["month_start"],
}


def profile_report(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Profile all five inputs: counts, distributions, labels, reconciliation and limit utilization.

    Sections run concurrently and share precomputed counts. Each is persisted as a table and reused
    until the inputs change. The result has one row per `section`, `subject` and `metric`.
    """

    def write_report(pending_commit: PendingCommit) -> None:
        builders = _get_section_builders(spark, data_dir, snapshot)

        def write_section(name: str) -> None:
            pending_commit.write(builders[name](), name)

        run_concurrently(spark, [partial(write_section, name) for name in SUBJECTS])

    definition = {
        "inputs": InputCatalog(spark, data_dir).versions(*FEEDS),
        **asdict(snapshot),
    }
    report = ResultStore(resolve_work_dir(spark, work_dir)).fetch(
        "profile_report", definition, write_report
    )
    section_dfs = {
        name: _unpivot_metrics(report.read(name), key_cols)
        for name, key_cols in SUBJECTS.items()
    }
    return union_labelled(section_dfs, "section")


def _unpivot_metrics(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Unpivot a section to one row per `subject` and `metric` with a non-null `value`."""
    metric_cols = [name for name in df.columns if name not in key_cols]
    subject_expr = f"concat_ws(' / ', {', '.join(key_cols)})" if key_cols else "'all'"
    return unpivot_measures(
        df, metric_cols, label="metric", keep=[f"{subject_expr} AS subject"]
    )


def _get_section_builders(
    spark: SparkSession, data_dir: str, snapshot: Snapshot
) -> dict[str, Callable[[], DataFrame]]:
    counts = CachedProfileCounts(InputCatalog(spark, data_dir))
    reconciled = checkpoint(reconciliation.reconciled(counts, snapshot))
    return {
        "columns": partial(overview.column_profile, spark, data_dir),
        "measures": partial(distributions.describe_numeric, spark, data_dir),
        "activity": partial(overview.activity, counts),
        "frequencies": partial(overview.frequencies, counts),
        "busiest_users": partial(overview.busiest_users, counts),
        "monthly_borrowers": partial(overview.monthly_borrowers, counts),
        "histograms": partial(distributions.value_histograms, counts),
        "daily_activations": partial(
            distributions.activation_day_histogram, spark, data_dir
        ),
        "label_normality": partial(_summarize_label_normality, spark, data_dir),
        "label_keys": partial(labels.label_key_uniqueness, spark, data_dir),
        "label_density": partial(labels.label_density, spark, data_dir),
        "label_outliers": partial(_summarize_outliers, spark, data_dir),
        "reconciliation": partial(_summarize_reconciliation, reconciled),
        "reconciliation_gaps": partial(reconciliation.gap_histogram, reconciled),
        "mask_bases": partial(
            reconciliation.mask_base_search, spark, data_dir, snapshot
        ),
        "limit_use": partial(reconciliation.limit_use, counts, snapshot),
    }


def _summarize_label_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        labels.label_normal_qq(spark, data_dir)
        .select("slope", "intercept", "r")
        .distinct()
    )


def _summarize_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    outliers_df = labels.label_outliers(spark, data_dir)
    return outliers_df.selectExpr(
        "count(*) AS row_count", "max(amount) AS largest_amount"
    )


def _summarize_reconciliation(reconciled: DataFrame) -> DataFrame:
    return reconciled.selectExpr(
        "count_if(decoded_diff = 0) AS agreeing_users",
        "count_if(decoded_diff <> 0) AS differing_users",
        "count_if(decoded_reported IS NULL) AS only_logged_users",
        "count_if(decoded_detail IS NULL) AS only_reported_users",
        "avg(abs(decoded_diff)) AS mean_abs_diff",
    )
