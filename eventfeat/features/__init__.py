"""Feature definitions that transform input tables and a snapshot into one row per user.

Each event log is reduced to a per-user summary in a single aggregation with fixed-size state.
Map-side partial aggregation limits skew: even an account with a third of all events shuffles only
one row per task. A feature group maps names to expressions over that summary, and Catalyst prunes
the aggregates and input columns that the selected groups do not use.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from eventfeat.functions import Sql

FeatureGroup = Mapping[str, Sql]


def select_feature_groups(summary: DataFrame, *groups: FeatureGroup) -> DataFrame:
    """Select `uid` and the features in the given groups."""
    features = [f"{sql} AS {name}" for group in groups for name, sql in group.items()]
    return summary.selectExpr("uid", *features)
