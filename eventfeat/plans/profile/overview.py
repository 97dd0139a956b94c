"""Overview of the input tables: schemas, row counts, value frequencies and most active users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventfeat.functions import named
from eventfeat.operators.compare import column_counts
from eventfeat.operators.ranking import top_n_rows
from eventfeat.operators.reshape import union_labelled
from eventfeat.plans.profile.tallies import ProfileCounts
from eventfeat.sources.inputs import InputCatalog, read_table
from eventfeat.sources.schemas import (
    CLICKS,
    EVENT_TIME_COLUMNS,
    FEEDS,
    LOANS,
    ORDERS,
    SCHEMAS,
    USERS,
)

SHOWN_ROWS = 5


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each stored column in the five input tables."""
    inputs = InputCatalog(spark, data_dir)
    profiles = {table: column_counts(inputs.as_stored(table)) for table in FEEDS}
    return union_labelled(profiles, "table_name")


def loan_preview(
    spark: SparkSession, data_dir: str, count: int = SHOWN_ROWS
) -> DataFrame:
    """Return the first `count` loans, sorted by all columns for a deterministic result."""
    loans = read_table(spark, data_dir, LOANS)
    return top_n_rows(loans, loans.columns, count)


def input_previews(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = FEEDS,
    count: int = SHOWN_ROWS,
) -> DataFrame:
    """Union each table's first `count` rows, sorted by all columns. Missing columns are null."""
    inputs = InputCatalog(spark, data_dir)
    previews = {
        table: top_n_rows(inputs.table(table), SCHEMAS[table].names, count)
        for table in tables
    }
    return union_labelled(previews, "table_name")


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, exact distinct users and events per user for each event table."""
    return activity(ProfileCounts(InputCatalog(spark, data_dir)))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per page, purchases per category, loans per hour and activations per month."""
    return frequencies(ProfileCounts(InputCatalog(spark, data_dir)))


def clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per user to assess activity skew."""
    counts = ProfileCounts(InputCatalog(spark, data_dir)).per_user(CLICKS)
    return counts.withColumnRenamed("row_count", "click_count")


def top_users(spark: SparkSession, data_dir: str, count: int = SHOWN_ROWS) -> DataFrame:
    """Return the top users by click count and by loan count, breaking ties by lowest uid."""
    return busiest_users(ProfileCounts(InputCatalog(spark, data_dir)), count)


def monthly_active_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct borrower count and the loan count per month."""
    return monthly_borrowers(ProfileCounts(InputCatalog(spark, data_dir)))


def activity(tallies: ProfileCounts) -> DataFrame:
    agg_exprs = named(row_count="coalesce(sum(row_count), 0)", users="count(uid)")
    counts = {
        table: tallies.per_user(table).agg(*agg_exprs) for table in EVENT_TIME_COLUMNS
    }
    rows_per_user_expr = "try_divide(row_count, users) AS rows_per_user"
    return union_labelled(counts, "table_name").selectExpr("*", rows_per_user_expr)


def frequencies(tallies: ProfileCounts) -> DataFrame:
    table_by_field = {
        "pid": CLICKS,
        "cate_id": ORDERS,
        "loan_hour": LOANS,
        "active_month": USERS,
    }
    counts = {
        field: tallies.values(table, field)
        .groupBy(*named(code=field))
        .agg(*named(row_count="sum(row_count)"))
        for field, table in table_by_field.items()
    }
    return union_labelled(counts, "field").filter("code IS NOT NULL")


def busiest_users(tallies: ProfileCounts, count: int = SHOWN_ROWS) -> DataFrame:
    top_users_by_table = {
        table: top_n_rows(tallies.per_user(table), ["-row_count", "uid"], count)
        for table in (CLICKS, LOANS)
    }
    return union_labelled(top_users_by_table, "table_name")


def monthly_borrowers(tallies: ProfileCounts) -> DataFrame:
    by_month = (
        tallies.loan_months().filter("month_start IS NOT NULL").groupBy("month_start")
    )
    return by_month.agg(*named(borrowers="count(uid)", loans="sum(loans)"))
