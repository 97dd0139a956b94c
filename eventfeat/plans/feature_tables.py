"""Jobs that build and save feature tables and matrices, reusing any that are up to date."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventfeat.features.tables import FeatureTables, build_stage_report
from eventfeat.operators.compare import compare_columns
from eventfeat.operators.reshape import unpivot_measures
from eventfeat.operators.statistics import describe
from eventfeat.session import run_concurrently
from eventfeat.snapshot import DEFAULT_SNAPSHOT, Snapshot

log = logging.getLogger(__name__)


def user_features(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Return each user's age, decoded credit limit, tenure and sex indicators."""
    return FeatureTables.open(spark, data_dir, work_dir).users(snapshot).read()


def loan_features(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Return loan features per borrower.

    Covers totals, repayment, continuity, cadence, credit utilization, and time and term shares.
    """
    return FeatureTables.open(spark, data_dir, work_dir).loans(snapshot).read()


def loan_band_features(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Return seven loan amount statistics per borrower for each of thirteen lookback bands."""
    return FeatureTables.open(spark, data_dir, work_dir).loan_bands(snapshot).read()


def click_features(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Return each user's click recency, code shares, time of day, monthly activity and cadence.

    Also saves the page and parameter vocabularies for scoring.
    """
    return FeatureTables.open(spark, data_dir, work_dir).clicks(snapshot).read()


def order_features(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Return net spend, recency weights, discount ratio and monthly spend statistics per buyer."""
    return FeatureTables.open(spark, data_dir, work_dir).orders(snapshot).read()


def label_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the reported monthly total, still masked, for each borrower that has one.

    Also saves and logs the label's count, mean, standard deviation, min, max and quartiles.
    """
    tables = FeatureTables.open(spark, data_dir, work_dir)
    labels = tables.labels()
    summary = tables.store.table(
        "label_summary",
        {"labels": labels.version},
        lambda: describe(unpivot_measures(labels.read(), ["label"]), ["label"]),
    )
    log.info("label summary: %s", summary.read().first().asDict())
    return labels.read()


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the user, loan, order, click and band features and the label for every user."""
    return (
        FeatureTables.open(spark, data_dir, work_dir).training_matrix(snapshot).read()
    )


def matrix_build_report(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the training matrix, or resume an interrupted build, and return a per-stage report."""
    return build_stage_report(
        FeatureTables.open(spark, data_dir, work_dir).training_stages(snapshot)
    )


def scoring_matrix(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the feature matrix one month after `snapshot`, using the training vocabulary."""
    tables = FeatureTables.open(spark, data_dir, work_dir)
    return tables.feature_matrix(
        snapshot.shifted(1), tables.vocabulary(snapshot)
    ).read()


def matrix_column_profile(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Return each scalar feature's non-null count and mean in the training and scoring matrices.

    Fails if the matrices differ in feature names, types or order.
    """
    tables = FeatureTables.open(spark, data_dir, work_dir)
    vocabulary = tables.vocabulary(snapshot)
    snapshots = (snapshot, snapshot.shifted(1))
    builds = [partial(tables.feature_matrix, as_of, vocabulary) for as_of in snapshots]
    training, scoring = run_concurrently(spark, builds)
    return compare_columns("uid", train=training.read(), score=scoring.read())
