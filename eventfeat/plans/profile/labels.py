"""Label quality checks and distributions. Labels stay on the masked scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfeat.features.users import label_users
from eventfeat.functions import literal, named
from eventfeat.functions.money import unmask
from eventfeat.operators.distributions import estimate_density, normal_qq
from eventfeat.operators.ranking import compute_sorted_runs
from eventfeat.operators.reshape import unpivot_measures
from eventfeat.sources.inputs import read_table
from eventfeat.sources.schemas import LOAN_SUMS, USERS

# Masked monthly totals above this value (about 390,000 decoded) are implausible.
OUTLIER_THRESHOLD = 8.0


def label_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row report on whether the label table is unique by uid and covers one month."""
    loan_sums = read_table(spark, data_dir, LOAN_SUMS)
    return (
        loan_sums.groupBy("uid")
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            "count(*) AS users",
            "count_if(count > 1) AS repeated_users",
            "coalesce(max(count), 0) AS max_rows_per_user",
        )
        .withColumn(
            "month_count", loan_sums.selectExpr("count(DISTINCT loan_month)").scalar()
        )
        .selectExpr(
            "*", "row_count = users AS one_row_per_user", "month_count = 1 AS one_month"
        )
    )


def label_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label's kernel density estimate and normalised histogram on a 100-point grid."""
    return estimate_density(read_table(spark, data_dir, LOAN_SUMS), "loan_sum")


def label_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points and a fitted line to assess the label's normality."""
    return normal_qq(read_table(spark, data_dir, LOAN_SUMS), "loan_sum")


def label_outliers(
    spark: SparkSession, data_dir: str, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return reported totals whose masked value exceeds `threshold`, with decoded amounts."""
    outliers = read_table(spark, data_dir, LOAN_SUMS).filter(
        f"loan_sum > {literal(threshold)}"
    )
    return outliers.select("*", *named(amount=unmask("loan_sum")))


def population_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's label (0 for non-borrowers) and sort position by label and uid."""
    ranked = compute_sorted_runs(
        _read_labelled_users(spark, data_dir), [], ["label", "uid"]
    )
    return ranked.selectExpr("uid", "label", "before AS pos")


def label_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute borrower share and mean label for each age, sex and decoded credit limit segment."""
    attributes = {"age": "age", "sex": "sex", "credit_limit": unmask("credit_limit")}
    users = _read_labelled_users(spark, data_dir)
    segments = unpivot_measures(
        users, attributes, "attribute", "segment", "bigint", keep=["label"]
    )
    agg_exprs = named(
        users="count(*)",
        borrowers="count_if(label > 0)",
        borrower_share="count_if(label > 0) / count(*)",
        mean_label="avg(label)",
    )
    return segments.groupBy("attribute", "segment").agg(*agg_exprs)


def _read_labelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    users = read_table(spark, data_dir, USERS)
    loan_sums = read_table(spark, data_dir, LOAN_SUMS)
    return label_users(users, loan_sums)
