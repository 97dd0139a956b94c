"""Skew detection: find hot keys that have too many rows for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventfeat.functions import is_in, named
from eventfeat.session import get_shuffle_partitions

# Minimum number of rows worth processing as a separate unit of work.
BLOCK_ROWS = 10_000

# Cap on the number of hot keys. A key outside the top N has less than 1/N of the rows.
MAX_HOT_KEYS = 10_000

# Expected number of rows sampled per block when estimating key sizes.
_SIGHTINGS = 20


def get_sample_fraction(block_rows: int) -> float:
    """Return the sampling fraction used by `sample_keys`."""
    return min(_SIGHTINGS, block_rows) / block_rows


def sample_keys(df: DataFrame, key: str, block_rows: int) -> DataFrame:
    return df.select(key).sample(get_sample_fraction(block_rows), seed=0)


def split_hot_keys(
    df: DataFrame,
    key: str,
    block_rows: int = BLOCK_ROWS,
    sample: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular-key rows and hot-key rows. The latter is None if no key is hot.

    A key is hot if its row count exceeds both `block_rows` and the average shuffle partition size.
    Callers sort a regular key in one task and distribute a hot key over many; both paths are exact.

    Key sizes are estimated from a sample to keep the shuffle small. The estimate only affects
    routing: every row appears in exactly one of the two outputs. Pass an existing `sample_keys`
    result as `sample` to avoid an extra scan.
    """
    samples_per_block = min(_SIGHTINGS, block_rows)
    top_counts = (
        (sample_keys(df, key, block_rows) if sample is None else sample)
        .rollup(key)
        .agg(*named(seen="count(*)", is_total=f"grouping({key}) = 1"))
        .filter(f"seen > {samples_per_block}")
        .orderBy("seen", ascending=False)
        .take(MAX_HOT_KEYS + 1)
    )
    sample_size = sum(row.seen for row in top_counts if row.is_total)
    skew_threshold = sample_size / get_shuffle_partitions(df.sparkSession)
    hot_keys = {
        row[key] for row in top_counts if not row.is_total and row.seen > skew_threshold
    }
    if not hot_keys:
        return df, None
    is_hot = f"if(isnull({key}), {None in hot_keys}, {is_in(key, sorted(hot_keys - {None}))})"
    return df.filter(f"NOT {is_hot}"), df.filter(is_hot)
