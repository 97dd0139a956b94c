"""Per-user click features (timing, frequency and code distribution) before the cutoff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventfeat.features import FeatureGroup, select_feature_groups
from eventfeat.features.vocabulary import Vocabulary
from eventfeat.functions import Sql, array, is_in, literal, named
from eventfeat.functions.cadence import count_distinct_small, history_weeks, mean_gap
from eventfeat.functions.rowwise import row_stats
from eventfeat.functions.times import (
    HOUR_BUCKETS,
    age_days,
    hour_bucket_conditions,
    month_start,
    nearest_weeks,
    recency_weight,
)
from eventfeat.snapshot import Snapshot

# Maximum number of codes counted inline in the summary aggregation, with one counter per code.
# Above this, the row would be too wide for Spark codegen, so codes are counted in long format.
MAX_INLINE_CODES = 80


def monthly_hour_counts(clicks: DataFrame) -> DataFrame:
    """Count clicks per user and month, by hour bucket and in total. Supports streaming input."""
    return (
        clicks.filter("click_time IS NOT NULL")
        .select(
            "uid",
            *named(month_start=month_start("click_time"), hour="hour(click_time)"),
        )
        .groupBy("uid", "month_start")
        .agg(*named(_hour_counts(), click_count="count(*)"))
    )


def summarize_clicks(
    clicks: DataFrame, snapshot: Snapshot, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Aggregate clicks per user over the history window, as input to the feature groups below.

    `clicks_m1`, `clicks_m2`, ... are null for months without a click. For each vocabulary
    field, `<field>_counts` is an array of the user's click counts per code.
    """
    vocabulary = vocabulary or {}
    age_weeks = nearest_weeks(age_days("click_time", snapshot.cutoff))
    history_df = clicks.filter(snapshot.in_history("click_time")).selectExpr(
        "*", "hour(click_time) AS hour", f"{age_weeks} AS weeks"
    )
    max_weeks = (snapshot.cutoff - snapshot.start).days // 7 + 1
    month_filters = snapshot.in_each_month("click_time")
    agg_exprs = {
        "clicks": "count(*)",
        "total_weight": f"sum({recency_weight('weeks')})",
        "newest_weeks": "min(weeks)",
        "oldest_weeks": "max(weeks)",
        "active_weeks": count_distinct_small("weeks", max_weeks),
        **{
            f"clicks_{month}": f"sum(if({cond}, 1, NULL))"
            for month, cond in month_filters.items()
        },
        **_hour_counts(),
    }
    if sum(map(len, vocabulary.values())) <= MAX_INLINE_CODES:
        return history_df.groupBy("uid").agg(
            *named(agg_exprs | _inline_code_counts(vocabulary))
        )
    summary_df = history_df.groupBy("uid").agg(*named(agg_exprs))
    return summary_df.join(_long_code_counts(history_df, vocabulary), "uid")


def recency() -> FeatureGroup:
    """Return the recency-weighted click count."""
    return {"interval_weight": "total_weight"}


def code_shares(vocabulary: Vocabulary) -> FeatureGroup:
    """Return an array per field with each code's share of the user's clicks."""
    return {
        f"{field}_shares": f"transform({field}_counts, hits -> {_code_share('hits')})"
        for field in vocabulary
    }


def hour_profile() -> FeatureGroup:
    """Return the click count for each hour bucket, followed by each bucket's share of clicks."""
    return {
        **{f"click_hour_{bucket}": f"click_hour_{bucket}" for bucket in HOUR_BUCKETS},
        **{
            f"per_hour_click{bucket}": f"click_hour_{bucket} / clicks"
            for bucket in HOUR_BUCKETS
        },
    }


def month_stats(snapshot: Snapshot) -> FeatureGroup:
    """Return summary statistics of monthly click counts, excluding months with no clicks."""
    stats = row_stats([f"clicks_{month}" for month in snapshot.month_names])
    stat_names = ("max", "min", "mean", "median", "std", "count", "sum")
    return {f"click_month_{stat}": stats[stat] for stat in stat_names}


def cadence(snapshot: Snapshot) -> FeatureGroup:
    """Return weeks since the last click, mean gap between active weeks, and the remaining gap."""
    gap = mean_gap(
        "newest_weeks", "oldest_weeks", "active_weeks", history_weeks(snapshot.months)
    )
    return {
        "last_click_interval": "newest_weeks",
        "per_interval": gap,
        "exceed_interval": f"{gap} - newest_weeks",
    }


def legacy_cadence(snapshot: Snapshot) -> FeatureGroup:
    """Return the cadence used to train older models: `span / k - 1` instead of `span / (k - 1)`."""
    span_weeks = history_weeks(snapshot.months)
    active_week_gap = "(oldest_weeks - newest_weeks) / active_weeks - 1"
    gap = f"if(active_weeks > 1, {active_week_gap}, {span_weeks} - newest_weeks)"
    return {
        "per_interval_as_written": gap,
        "exceed_interval_as_written": f"{gap} - newest_weeks",
        "per_click_interval": literal(span_weeks),
    }


def click_features(
    clicks: DataFrame, snapshot: Snapshot, vocabulary: Vocabulary
) -> DataFrame:
    """Compute all non-legacy feature groups from a single scan of the clicks."""
    return select_feature_groups(
        summarize_clicks(clicks, snapshot, vocabulary),
        recency(),
        code_shares(vocabulary),
        hour_profile(),
        month_stats(snapshot),
        cadence(snapshot),
    )


def code_shares_long(
    clicks: DataFrame, snapshot: Snapshot, vocabulary: Vocabulary
) -> DataFrame:
    """Return `code_shares` in long format: one row per user, field and clicked vocabulary code."""
    fields = array(literal(field) for field in vocabulary for _ in vocabulary[field])
    codes = _code_array([code for field in vocabulary for code in vocabulary[field]])
    count_cols = ", ".join(f"{field}_counts" for field in vocabulary)
    return (
        summarize_clicks(clicks, snapshot, vocabulary)
        .selectExpr(
            "uid", "clicks", f"posexplode(concat({count_cols})) AS (index, click_count)"
        )
        .filter("click_count > 0")
        .selectExpr(
            "uid",
            f"string({fields}[index]) AS field",
            f"{codes}[index] AS code",
            "click_count",
            f"{_code_share('click_count')} AS click_share",
        )
    )


def _code_share(hits: Sql) -> Sql:
    """Return a code's click share, adding 1 to the denominator to smooth low-activity users."""
    return f"{hits} / (clicks + 1)"


def _hour_counts() -> dict[str, Sql]:
    conditions = hour_bucket_conditions("hour")
    return {
        f"click_hour_{bucket}": f"count_if({cond})"
        for bucket, cond in conditions.items()
    }


def _code_array(codes: Sequence[int]) -> Sql:
    return f"CAST({array(map(literal, codes))} AS array<int>)"


def _inline_code_counts(vocabulary: Vocabulary) -> dict[str, Sql]:
    counters = {
        field: array(f"count_if({field} = {code})" for code in codes)
        for field, codes in vocabulary.items()
    }
    return {
        f"{field}_counts": f"CAST({sql} AS array<bigint>)"
        for field, sql in counters.items()
    }


def _long_code_counts(history_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the same arrays as `_inline_code_counts` by aggregating in long format.

    Each user's intermediate map holds at most one entry per vocabulary code.
    """
    map_exprs, array_exprs = {}, {}
    for field, codes in vocabulary.items():
        in_vocab = f"field = {literal(field)} AND {is_in('code', codes)}"
        map_exprs[field] = (
            f"map_from_entries(collect_list(if({in_vocab}, struct(code, count), NULL)))"
        )
        count_expr = f"coalesce({field}[code], 0)"
        array_exprs[f"{field}_counts"] = (
            f"transform({_code_array(codes)}, code -> {count_expr})"
        )
    unpivoted_df = history_df.unpivot("uid", list(vocabulary), "field", "code")
    counts_df = unpivoted_df.groupBy("uid", "field", "code").count()
    return select_feature_groups(
        counts_df.groupBy("uid").agg(*named(map_exprs)), array_exprs
    )
