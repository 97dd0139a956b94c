"""Statistics over disjoint lookback bands, such as 1 to 3 days ago and 4 to 7 days ago."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from eventfeat.functions import Sql, named, struct
from eventfeat.operators.statistics import GROUP_STATS, exact_group_stats

# Band boundaries as event age in days. Lower bounds are exclusive, upper bounds inclusive.
BAND_EDGES = (0, 3, 7, 14, 21, 28, 35, 42, 49, 56, 63, 70, 77, 84)


def band_end(age: Sql, edges: Sequence[int] = BAND_EDGES) -> Sql:
    """Return the upper edge of the band with `low < age <= high`, or null if none matches."""
    if len(edges) < 2 or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"bands need two or more rising edges, not {list(edges)}")
    when_clauses = " ".join(f"WHEN {age} <= {high} THEN {high}" for high in edges[1:])
    return f"CASE WHEN {age} <= {edges[0]} THEN NULL {when_clauses} END"


def band_stats(
    events: DataFrame, key: str, age: str, value: str, edges: Sequence[int] = BAND_EDGES
) -> DataFrame:
    """Compute `GROUP_STATS` in long format, with one row per key and non-empty `band_end`."""
    in_range_events = events.filter(f"{age} > {edges[0]} AND {age} <= {edges[-1]}")
    return _stats_per_band(in_range_events, key, age, value, edges)


def band_features(
    events: DataFrame,
    key: str,
    age: str,
    value: str,
    prefix: str,
    edges: Sequence[int] = BAND_EDGES,
) -> DataFrame:
    """Pivot band statistics to one row per key, with columns named `<prefix>_<band_end>_<stat>`.

    Undefined statistics are filled with 0, so a key whose events all fall outside the bands gets
    a row of zeros.
    """
    map_entry = f"if(isnull(band_end), NULL, struct(band_end, struct({', '.join(GROUP_STATS)})))"
    bands_struct = struct({f"band_{high}": f"bands[{high}]" for high in edges[1:]})
    feature_exprs = [
        f"coalesce(`band_{high}`.{stat}, 0) AS `{prefix}_{high}_{stat}`"
        for high in edges[1:]
        for stat in GROUP_STATS
    ]
    return (
        _stats_per_band(events, key, age, value, edges)
        .groupBy(key)
        # The collected list is bounded: at most one entry per band.
        .agg(*named(bands=f"map_from_entries(collect_list({map_entry}))"))
        .selectExpr(key, f"inline(array({bands_struct}))")
        .selectExpr(key, *feature_exprs)
    )


def _stats_per_band(
    events: DataFrame, key: str, age: str, value: str, edges: Sequence[int]
) -> DataFrame:
    banded = events.selectExpr(key, f"{band_end(age, edges)} AS band_end", value)
    return exact_group_stats(banded, key, "band_end", value)
