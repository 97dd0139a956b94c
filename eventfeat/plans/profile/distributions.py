"""Exact distributions of numeric columns. Monetary values stay masked unless marked as decoded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from eventfeat.functions import Sql, named
from eventfeat.functions.money import unmask
from eventfeat.functions.times import days_until
from eventfeat.operators.distributions import histograms
from eventfeat.operators.ranking import assign_positions, compute_sorted_runs
from eventfeat.operators.reshape import unpivot_measures, union_all
from eventfeat.operators.statistics import describe
from eventfeat.plans.profile.tallies import ProfileCounts
from eventfeat.snapshot import DEFAULT_SNAPSHOT, Snapshot
from eventfeat.sources.inputs import InputCatalog, read_table
from eventfeat.sources.schemas import CLICKS, LOAN_SUMS, LOANS, ORDERS, USERS

# Numeric measure columns per table, excluding keys, categorical codes and timestamps.
MEASURES = {
    USERS: ("age", "credit_limit"),
    LOANS: ("loan_amount", "plannum"),
    ORDERS: ("price", "qty", "discount"),
    LOAN_SUMS: ("loan_sum",),
}


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each measure."""
    series = {
        table: {f"{table}/{column}": column for column in columns}
        for table, columns in MEASURES.items()
    }
    series_names = [name for measures in series.values() for name in measures]
    stats = describe(_read_series(spark, data_dir, series), series_names)
    source_cols = named(
        table_name="split(series, '/')[0]", column_name="split(series, '/')[1]"
    )
    return stats.select(*source_cols, "*").drop("series")


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin histograms of the click, loan and user columns."""
    return value_histograms(ProfileCounts(InputCatalog(spark, data_dir)))


def value_histograms(tallies: ProfileCounts) -> DataFrame:
    return histograms(
        [
            tallies.values(CLICKS, "pid", "param"),
            tallies.values(USERS, "age", "sex", "credit_limit"),
            tallies.values(
                LOANS, "plannum", "loan_amount", "loan_month", "decoded_amount"
            ),
        ]
    )


def activation_day_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of daily activation counts to help identify campaign spikes."""
    daily_counts = (
        read_table(spark, data_dir, USERS).groupBy("active_date").count().dropna()
    )
    bins = histograms([daily_counts.select("count")])
    return bins.drop("series").withColumnRenamed("row_count", "day_count")


def rank_curves(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Rank monetary and tenure values in ascending order to reveal steps and outliers.

    Tenure is measured up to the end of the snapshot's label month.
    """
    tenure_expr = days_until("active_date", snapshot.shifted(1).cutoff)
    series = {
        LOANS: ["loan_amount"],
        ORDERS: ["discount"],
        LOAN_SUMS: ["loan_sum"],
        USERS: {"credit_limit": "credit_limit", "tenure_days": tenure_expr},
    }
    return assign_positions(
        _read_series(spark, data_dir, series), ["series"], ["value"]
    )


def credit_limit_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each decoded initial credit limit and users below that limit."""
    limits = read_table(spark, data_dir, USERS).select(
        *named(credit_limit=unmask("credit_limit"))
    )
    tiers = compute_sorted_runs(limits.dropna(), [], ["credit_limit"])
    return tiers.withColumnsRenamed({"copies": "users", "before": "users_below"})


def _read_series(
    spark: SparkSession,
    data_dir: str,
    series: Mapping[str, Mapping[str, Sql] | Sequence[str]],
) -> DataFrame:
    inputs = InputCatalog(spark, data_dir)
    return union_all(
        unpivot_measures(inputs.table(table), measures)
        for table, measures in series.items()
    )
