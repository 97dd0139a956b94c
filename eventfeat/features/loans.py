"""Per-user loan features before the cutoff: amounts, timing and terms."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame

from eventfeat.features import FeatureGroup, select_feature_groups
from eventfeat.features.users import user_features
from eventfeat.functions import literal, named
from eventfeat.functions.cadence import history_weeks, mean_gap
from eventfeat.functions.money import mask, unmask_or_zero
from eventfeat.functions.rowwise import count_non_null, row_stats
from eventfeat.functions.times import (
    HOUR_BUCKETS,
    age_days,
    hour_bucket,
    hour_bucket_conditions,
    month_start,
    nearest_weeks,
    recency_weight,
)
from eventfeat.operators.bands import BAND_EDGES, band_features
from eventfeat.snapshot import Snapshot, add_months

# Available loan terms, in monthly instalments.
TERMS = (1, 3, 6, 12)


def decode_loans(loans: DataFrame, cutoff: date) -> DataFrame:
    """Unmask loan amounts and add calendar fields, age and, before the cutoff, a recency weight."""
    days = age_days("loan_time", cutoff)
    weight = f"if(loan_time < {literal(cutoff)}, {recency_weight('age_weeks')}, NULL)"
    return loans.selectExpr(
        "uid",
        "loan_time",
        "plannum",
        f"{unmask_or_zero('loan_amount')} AS amount",
        "month(loan_time) AS loan_month",
        "hour(loan_time) AS loan_hour",
        f"{hour_bucket('hour(loan_time)', 'loan')} AS hour_bucket",
        f"{days} AS age_days",
        f"{nearest_weeks(days)} AS age_weeks",
    ).selectExpr("*", f"{weight} AS weight")


def monthly_loan_totals(loans: DataFrame) -> DataFrame:
    """Count loans and sum their amounts per user and month. Supports streaming input."""
    return (
        loans.filter("loan_time IS NOT NULL")
        .groupBy("uid", *named(month_start=month_start("loan_time")))
        .agg(*named(loans="count(*)", amount=f"sum({unmask_or_zero('loan_amount')})"))
    )


def logged_labels(loans: DataFrame, month: Snapshot) -> DataFrame:
    """Return each borrower's total for the month from the loan log as a masked `label`."""
    total = mask(f"sum({unmask_or_zero('loan_amount')})")
    return (
        loans.filter(month.in_history("loan_time"))
        .groupBy("uid")
        .agg(*named(label=total))
    )


def summarize_loans(
    loans: DataFrame, snapshot: Snapshot, terms: Sequence[int] = TERMS
) -> DataFrame:
    """Aggregate loans per borrower over the history window, as input to the feature groups below.

    `amount_m1`, `amount_m2`, ... are null for months without a loan.
    """
    is_settled = (
        f"plannum = 1 AND loan_time < {literal(add_months(snapshot.cutoff, -1))}"
    )
    month_conds = snapshot.in_each_month("loan_time")
    hour_conds = hour_bucket_conditions("loan_hour")
    agg_exprs = {
        "loans": "count(*)",
        "total_amount": "sum(amount)",
        "largest_amount": "max(amount)",
        "total_terms": "sum(coalesce(plannum, 0))",
        "total_weight": "sum(weight)",
        "weighted_amount": "sum(amount * weight)",
        "instalments": f"sum(if(plannum > 0 AND NOT ({is_settled}), amount / plannum, 0))",
        "newest_weeks": "min(age_weeks)",
        "oldest_weeks": "max(age_weeks)",
        **{
            f"amount_{month}": f"sum(if({cond}, amount, NULL))"
            for month, cond in month_conds.items()
        },
        **{
            f"loans_at_{code}": f"count_if({cond})" for code, cond in hour_conds.items()
        },
        **{f"loans_over_{term}": f"count_if(plannum = {term})" for term in terms},
    }
    summary = _get_loan_history(loans, snapshot).groupBy("uid").agg(*named(agg_exprs))
    return summary.selectExpr(
        "*", f"{count_non_null(_monthly_amount_columns(snapshot))} AS active_months"
    )


def summarize_accounts(
    loans: DataFrame, users: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Extend `summarize_loans` with `credit_limit` and `tenure_weeks` (null for unknown users)."""
    accounts = user_features(users, snapshot).selectExpr(
        "uid", "credit_limit", "week AS tenure_weeks"
    )
    return summarize_loans(loans, snapshot).join(accounts, "uid", "left")


def totals() -> FeatureGroup:
    """Define total amount and terms, plus the recency-weighted loan count and amount."""
    return {
        "loan_amount": "total_amount",
        "plannum": "total_terms",
        "distance_time_weight": "total_weight",
        "loan_weight": "weighted_amount",
    }


def month_averages() -> FeatureGroup:
    """Define average terms and amount per month with a loan."""
    return {
        "per_month_plannum": "total_terms / active_months",
        "per_month_amount": "total_amount / active_months",
    }


def repayment() -> FeatureGroup:
    """Define the instalment amount due next month.

    Only single-instalment loans taken before the last history month count as settled.
    """
    return {"repay": "instalments"}


def continuity(snapshot: Snapshot) -> FeatureGroup:
    """Define continuity features. A pair of months matches if both or neither have a loan."""
    month_pair_flags = {
        f"loan_continue_{first}{second}": f"int(isnull(amount_{first}) = isnull(amount_{second}))"
        for first, second in combinations(snapshot.month_names, 2)
    }
    all_months_active = f"int(active_months = {snapshot.months})"
    return {
        "loan_sum_month": "active_months",
        **month_pair_flags,
        "loan_continue_all": all_months_active,
    }


def month_stats(snapshot: Snapshot) -> FeatureGroup:
    """Define statistics of monthly loan totals, excluding months without loans."""
    stats = row_stats(_monthly_amount_columns(snapshot))
    return {
        f"month_{stat}": stats[stat] for stat in ("min", "mean", "max", "std", "median")
    }


def hour_shares() -> FeatureGroup:
    """Define the share of loans in each hour bucket."""
    return {f"loan_hour_{code}": f"loans_at_{code} / loans" for code in HOUR_BUCKETS}


def cadence(snapshot: Snapshot) -> FeatureGroup:
    """Define weeks since the last loan, the mean gap between loans, and their difference."""
    gap = mean_gap(
        "newest_weeks", "oldest_weeks", "loans", history_weeks(snapshot.months)
    )
    return {
        "diff_week": "newest_weeks",
        "per_loan_time_interval": gap,
        "exceed_per_interval": f"newest_weeks - {gap}",
    }


def term_shares(terms: Sequence[int] = TERMS) -> FeatureGroup:
    """Define the share of loans per term. Unlisted terms count only in the total, `plannum_sum`."""
    shares = {f"plannum_{term:02d}": f"loans_over_{term} / loans" for term in terms}
    return {**shares, "plannum_sum": "loans"}


def implied_limit() -> FeatureGroup:
    """Define the implied credit limit. Requires `summarize_accounts` output.

    A loan above the initial limit implies that the limit was raised.
    """
    return {"new_limit": "greatest(credit_limit, largest_amount)"}


def limit_excess(snapshot: Snapshot) -> FeatureGroup:
    """Define each month's total minus the initial limit. Requires `summarize_accounts` output."""
    return {
        f"loan_exceed_{month}": f"coalesce(amount_{month}, 0) - credit_limit"
        for month in snapshot.month_names
    }


def first_loan_delay() -> FeatureGroup:
    """Define weeks from activation to the first loan in the history window.

    Requires `summarize_accounts` output.
    """
    return {"active_loan_distance": "tenure_weeks - oldest_weeks"}


def loan_totals(loans: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Compute each borrower's totals, recency-weighted totals and averages per active month."""
    return select_feature_groups(
        summarize_loans(loans, snapshot), totals(), month_averages()
    )


def loan_features(loans: DataFrame, users: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Compute all feature groups from one scan of the loans, filling nulls with 0."""
    return select_feature_groups(
        summarize_accounts(loans, users, snapshot),
        totals(),
        month_averages(),
        repayment(),
        continuity(snapshot),
        month_stats(snapshot),
        hour_shares(),
        cadence(snapshot),
        implied_limit(),
        limit_excess(snapshot),
        first_loan_delay(),
        term_shares(),
    ).fillna(0)


def loan_band_features(
    loans: DataFrame, snapshot: Snapshot, edges: Sequence[int] = BAND_EDGES
) -> DataFrame:
    """Compute seven loan amount statistics per borrower and lookback band.

    The default edges exclude loans less than a day or more than 84 days old. Set the first edge
    to -1 to include the last day.
    """
    return band_features(
        _get_loan_history(loans, snapshot), "uid", "age_days", "amount", "loan", edges
    )


def _get_loan_history(loans: DataFrame, snapshot: Snapshot) -> DataFrame:
    return decode_loans(loans.filter(snapshot.in_history("loan_time")), snapshot.cutoff)


def _monthly_amount_columns(snapshot: Snapshot) -> list[str]:
    return [f"amount_{month}" for month in snapshot.month_names]
