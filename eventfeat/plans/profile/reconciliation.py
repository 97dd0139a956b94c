"""Reconciliation of the loan table against reported totals and credit limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventfeat.features.users import labels
from eventfeat.functions import array, literal, named, struct
from eventfeat.functions.money import unmask_or_zero
from eventfeat.operators.distributions import histograms
from eventfeat.operators.ranking import top_n_rows, assign_positions
from eventfeat.operators.reshape import unpivot_measures
from eventfeat.plans.profile.tallies import ProfileCounts
from eventfeat.session import checkpoint
from eventfeat.snapshot import DEFAULT_SNAPSHOT, Snapshot
from eventfeat.sources.inputs import InputCatalog, read_table
from eventfeat.sources.schemas import LOAN_SUMS, LOANS, USERS

CANDIDATE_BASES = range(2, 11)
GAPS = ("masked_diff", "decoded_diff")


def reconcile_loan_totals(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute each user's reported total minus their label-month loans, masked and decoded.

    Only decoded amounts are additive. Users missing from one side of the join have nulls for
    that side and for the differences.
    """
    return reconciled(ProfileCounts(InputCatalog(spark, data_dir)), snapshot)


def reconciled(tallies: ProfileCounts, snapshot: Snapshot) -> DataFrame:
    detail = tallies.loan_months(snapshot.label_month).select(
        "uid", *named(masked_detail="masked_amount", decoded_detail="amount")
    )
    reported = labels(tallies.inputs.table(LOAN_SUMS)).select(
        "uid", *named(masked_reported="label", decoded_reported=unmask_or_zero("label"))
    )
    return detail.join(reported, "uid", "full").selectExpr(
        "uid",
        "masked_detail",
        "masked_reported",
        "masked_reported - masked_detail AS masked_diff",
        "decoded_detail",
        "decoded_reported",
        "decoded_reported - decoded_detail AS decoded_diff",
    )


def reconcile_gap_histogram(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute histograms of masked and decoded differences between reported and logged totals."""
    gaps = checkpoint(reconcile_loan_totals(spark, data_dir, snapshot).select(*GAPS))
    return gap_histogram(gaps)


def gap_histogram(gaps: DataFrame) -> DataFrame:
    return histograms([gaps.select(*GAPS)]).withColumnRenamed("row_count", "users")


def reconcile_gap_curves(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Rank masked and decoded differences in ascending order; matching totals plot flat at zero."""
    gaps = unpivot_measures(reconcile_loan_totals(spark, data_dir, snapshot), GAPS)
    return assign_positions(gaps, ["series"], ["value"])


def mask_base_search(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    bases: Sequence[int] = CANDIDATE_BASES,
) -> DataFrame:
    """Rank candidate mask bases by fewest mismatches between decoded loans and reported totals.

    All bases are evaluated with a single scan and join.
    """
    # Sum as decimal: with too large a base, a high-volume user's total can overflow 64 bits.
    sum_exprs = {
        f"sum_{base}": f"sum(CAST({unmask_or_zero('loan_amount', base)} AS decimal(20)))"
        for base in bases
    }
    diff_exprs = {
        base: f"({unmask_or_zero('label', base)} - sum_{base})" for base in bases
    }
    metrics_expr = array(
        struct(
            base=literal(base),
            users="count(*)",
            mismatches=f"count_if({diff_expr} <> 0)",
            mean_abs_diff=f"avg(double(abs({diff_expr})))",
        )
        for base, diff_expr in diff_exprs.items()
    )
    detail = (
        _read_loans_in_window(spark, data_dir, snapshot.label_month)
        .groupBy("uid")
        .agg(*named(sum_exprs))
    )
    reported = labels(read_table(spark, data_dir, LOAN_SUMS)).filter(
        "label IS NOT NULL"
    )
    results = detail.join(reported, "uid").selectExpr(f"inline({metrics_expr})")
    ranked = top_n_rows(results, ["mismatches", "base"], len(bases))
    return ranked.select(*results.columns, "place")


def over_limit_counts(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Count borrowers who did and did not reach their credit limit in each month.

    Covers the history window and label month. A null limit in the user table is treated as 0;
    borrowers missing from the user table are always counted as `not_reached`.
    """
    return limit_use(ProfileCounts(InputCatalog(spark, data_dir)), snapshot)


def limit_use(tallies: ProfileCounts, snapshot: Snapshot) -> DataFrame:
    limit_expr = unmask_or_zero("credit_limit")
    limits = tallies.inputs.table(USERS).selectExpr(
        "uid", f"{limit_expr} AS credit_limit"
    )
    reached_count_expr = "count_if(amount >= credit_limit)"
    return (
        tallies.loan_months(snapshot.with_label_month)
        .join(limits, "uid", "left")
        .groupBy("month_start")
        .agg(
            *named(
                reached=reached_count_expr,
                not_reached=f"count(*) - {reached_count_expr}",
            )
        )
    )


def _read_loans_in_window(
    spark: SparkSession, data_dir: str, span: Snapshot
) -> DataFrame:
    return read_table(spark, data_dir, LOANS, span).filter(span.in_history("loan_time"))
