"""Loan table jobs: decoded rows and standalone outputs for each feature group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfeat.features import loans, select_feature_groups
from eventfeat.functions.money import unmask_or_zero
from eventfeat.operators.events import first_event
from eventfeat.snapshot import DEFAULT_SNAPSHOT, Snapshot
from eventfeat.sources.inputs import read_table
from eventfeat.sources.schemas import LOANS, USERS


def decoded_loans(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Return all loans with decoded amounts, calendar fields, age and recency weight."""
    return loans.decode_loans(read_table(spark, data_dir, LOANS), snapshot.cutoff)


def first_loan(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Return each borrower's earliest loan in the history window.

    Ties are broken by lowest amount, then shortest term.
    """
    history = read_table(spark, data_dir, LOANS, snapshot).filter(
        snapshot.in_history("loan_time")
    )
    first_loans = first_event(history, "uid", ["loan_time", "loan_amount", "plannum"])
    amount_expr = unmask_or_zero("loan_amount")
    return first_loans.selectExpr(
        "uid", "loan_time", f"{amount_expr} AS amount", "plannum"
    )


def loan_totals(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute total, recency-weighted and per-active-month loan aggregates per borrower."""
    return loans.loan_totals(read_table(spark, data_dir, LOANS, snapshot), snapshot)


def loan_month_averages(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Average each borrower's monthly term and amount totals over their active months."""
    return select_feature_groups(
        _build_loan_summary(spark, data_dir, snapshot), loans.month_averages()
    )


def repayment_due(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Estimate the instalments each borrower owes in the month after the cutoff."""
    return select_feature_groups(
        _build_loan_summary(spark, data_dir, snapshot), loans.repayment()
    )


def loan_continuity(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Count each borrower's active months and flag month pairs with the same activity status."""
    return select_feature_groups(
        _build_loan_summary(spark, data_dir, snapshot), loans.continuity(snapshot)
    )


def loan_month_stats(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute statistics of each borrower's monthly totals, excluding months without loans."""
    return select_feature_groups(
        _build_loan_summary(spark, data_dir, snapshot), loans.month_stats(snapshot)
    )


def loan_hour_shares(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute each borrower's share of loans in each of six time-of-day buckets."""
    return select_feature_groups(
        _build_loan_summary(spark, data_dir, snapshot), loans.hour_shares()
    )


def loan_cadence(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute weeks since the last loan, mean loan interval and their difference per borrower."""
    return select_feature_groups(
        _build_loan_summary(spark, data_dir, snapshot), loans.cadence(snapshot)
    )


def loan_term_shares(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute each borrower's share of loans by term (number of instalments)."""
    return select_feature_groups(
        _build_loan_summary(spark, data_dir, snapshot), loans.term_shares()
    )


def implied_limit(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Estimate each borrower's current limit as the greater of initial limit and largest loan."""
    return select_feature_groups(
        _build_account_summary(spark, data_dir, snapshot), loans.implied_limit()
    )


def loan_limit_excess(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Return each borrower's monthly totals minus their initial limit, or null if it is unknown."""
    summary = _build_account_summary(spark, data_dir, snapshot)
    return select_feature_groups(summary, loans.limit_excess(snapshot))


def first_loan_delay(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute weeks from each borrower's activation to their first loan in the history window."""
    return select_feature_groups(
        _build_account_summary(spark, data_dir, snapshot), loans.first_loan_delay()
    )


def _build_loan_summary(
    spark: SparkSession, data_dir: str, snapshot: Snapshot
) -> DataFrame:
    return loans.summarize_loans(read_table(spark, data_dir, LOANS, snapshot), snapshot)


def _build_account_summary(
    spark: SparkSession, data_dir: str, snapshot: Snapshot
) -> DataFrame:
    loans_df = read_table(spark, data_dir, LOANS, snapshot)
    users_df = read_table(spark, data_dir, USERS)
    return loans.summarize_accounts(loans_df, users_df, snapshot)
