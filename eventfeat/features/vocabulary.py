"""Vocabulary of page and parameter codes, with one feature per code.

The vocabulary is fitted on the training history and reused for scoring to keep features consistent
between the two. Out-of-vocabulary codes contribute only to a user's total click count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from eventfeat.functions import named
from eventfeat.functions.times import in_time_range
from eventfeat.operators.reshape import unpivot_measures
from eventfeat.snapshot import Snapshot

CODE_FIELDS = ("pid", "param")
MAX_CODES = 100_000

# Maps each field to its codes in ascending order.
Vocabulary = Mapping[str, Sequence[int]]


def count_clicks_by_code(clicks: DataFrame, **snapshots: Snapshot) -> DataFrame:
    """Count clicks per `field` and non-null `code` for each named history window in one scan."""
    start = min(snapshot.start for snapshot in snapshots.values())
    end = max(snapshot.cutoff for snapshot in snapshots.values())
    count_exprs = {
        name: f"count_if({s.in_history('click_time')})" for name, s in snapshots.items()
    }
    clicks_in_range = clicks.filter(in_time_range("click_time", start, end))
    pair_counts = clicks_in_range.groupBy(*CODE_FIELDS).agg(*named(count_exprs))
    return (
        unpivot_measures(
            pair_counts, CODE_FIELDS, "field", "code", "int", keep=list(snapshots)
        )
        .groupBy("field", "code")
        .agg(*named({name: f"sum({name})" for name in snapshots}))
    )


def fit_vocabulary(clicks: DataFrame, snapshot: Snapshot) -> Vocabulary:
    """Build a vocabulary from all codes clicked in the history window."""
    return collect_vocabulary(count_clicks_by_code(clicks, clicks_in_history=snapshot))


def collect_vocabulary(codes: DataFrame, max_codes: int = MAX_CODES) -> Vocabulary:
    """Collect a DataFrame of distinct `field` and `code` pairs into a vocabulary.

    The codes are needed on the driver to build the feature query plan. Raises `ValueError` above
    `max_codes`, since such high cardinality indicates an identifier rather than a category.
    """
    rows = codes.select("field", "code").orderBy("field", "code").take(max_codes + 1)
    if len(rows) > max_codes:
        raise ValueError(
            f"more than {max_codes} codes are too many for one feature each"
        )
    return {
        field: [row.code for row in rows if row.field == field] for field in CODE_FIELDS
    }
