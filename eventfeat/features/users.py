"""User account features and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventfeat.features import select_feature_groups
from eventfeat.functions import named
from eventfeat.functions.money import unmask
from eventfeat.functions.rowwise import one_hot
from eventfeat.functions.times import days_until, nearest_weeks
from eventfeat.snapshot import Snapshot

SEX_CODES = (1, 2)


def user_features(users: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return age, unmasked credit limit, tenure in days and weeks, and one-hot encoded sex.

    Users activated after the cutoff are kept and have a negative tenure.
    """
    tenure_days = days_until("active_date", snapshot.cutoff)
    account_features = {
        "age": "age",
        "credit_limit": unmask("credit_limit"),
        "day": tenure_days,
        "week": nearest_weeks(tenure_days),
    }
    return select_feature_groups(users, account_features, one_hot("sex", SEX_CODES))


def labels(loan_sums: DataFrame) -> DataFrame:
    """Return one `label` per user in `loan_sums`: the reported monthly total, still masked.

    Rows with the same uid are duplicates, so it does not matter which one is kept.
    """
    return loan_sums.groupBy("uid").agg(*named(label="max(loan_sum)"))


def label_users(users: DataFrame, loan_sums: DataFrame) -> DataFrame:
    """Left join `label` onto users, defaulting to 0 when no total is reported."""
    return users.join(labels(loan_sums), "uid", "left").fillna(0, ["label"])
