"""Exact distributed ranking for groups of any size. Sort order is ascending, nulls last."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, expr

from eventfeat.functions import Sql, array, literal, named, struct
from eventfeat.functions.rowwise import nulls_last_key
from eventfeat.operators.hot_keys import (
    BLOCK_ROWS,
    sample_keys,
    get_sample_fraction,
    split_hot_keys,
)
from eventfeat.session import checkpoint, get_shuffle_partitions

# Per range partition: the minimum blocks that justify a task, and the keys sampled for its bounds.
_BLOCKS_PER_SLICE = 100
_KEYS_PER_SLICE = 50


def compute_sorted_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Run-length encode the sorted `order_by` values within each `keys` group, one row per run.

    `copies` is the run length and `before` is the number of preceding rows in the group. Duplicates
    are counted before the shuffle. The runs are then range-partitioned and each partition is
    numbered by its own window, so no task has to sort an entire group.
    """
    partition_cols = [*keys, "slice"]
    partition_key = f"struct({', '.join(partition_cols)})"
    # Range bounds come from a random sample. Checkpoint so both uses below see the same bounds.
    runs = checkpoint(
        df.groupBy(*keys, *order_by)
        .agg(*named(copies="count(*)"))
        .repartitionByRange(*keys, *map(asc_nulls_last, order_by))
        .selectExpr("*", "spark_partition_id() AS slice")
    )
    offset_expr = _count_preceding_rows(partition_cols, order_by)
    num_partitions = runs.rdd.getNumPartitions()
    if num_partitions > 1:
        # Only a partition's first group can start in an earlier one: at most one row per partition.
        offsets = (
            runs.groupBy(*partition_cols)
            .agg(*named(copies="sum(copies)"))
            .selectExpr(
                f"{partition_key} AS continued",
                f"{_count_preceding_rows(keys, ['slice'])} AS carried",
            )
            .filter("carried > 0")
        )
        # The window's default hash partitioning would put several ranges in the same task.
        runs = runs.repartitionById(num_partitions, "slice")
        runs = runs.join(
            broadcast(offsets), expr(f"{partition_key} = continued"), "left"
        )
        offset_expr = f"coalesce(carried, 0) + {offset_expr}"
    return runs.selectExpr(*keys, *order_by, "copies", f"{offset_expr} AS before")


def assign_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's `keys` and `order_by` columns and its 0-based position `pos` in its group.

    Ties get consecutive positions. Long runs are split into blocks and repartitioned before being
    exploded, so a skewed value is not written by a single task. Block size grows with the square
    root of the run length, which keeps both the size and the number of blocks small.
    """
    block_exprs = named(
        run_end="before + copies - 1",
        step=f"greatest({block_rows}, ceil(sqrt(copies)))",
    )
    blocks = (
        compute_sorted_runs(df, keys, order_by)
        .select("*", *block_exprs)
        .selectExpr("*", "explode(sequence(before, run_end, step)) AS block_start")
        # An explicit count stops AQE from coalescing these small partitions before the explode.
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, "block_start")
    )
    positions = "sequence(block_start, least(block_start + step - 1, run_end))"
    return blocks.selectExpr(*keys, f"explode({positions}) AS pos", *order_by)


def add_row_number_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Sort by `key` and `order_by`, and add a 1-based row number `seq` within each key.

    One key sample provides both the hot keys and the range partition bounds. Regular keys then need
    a single shuffle for both numbering and global ordering, for two scans in total. A third scan
    splits hot keys into consecutive blocks. Each block enters the same shuffle as a separate key
    and is numbered from its starting offset.
    """
    df = df.select(key, *order_by)
    sample = checkpoint(sample_keys(df, key, block_rows))
    regular_df, hot_df = split_hot_keys(df, key, block_rows, sample)
    bounds, partition_rows = _compute_range_bounds(df.select(key), sample, block_rows)
    blocks = _assign_range_index(
        regular_df.selectExpr("*", "0L AS block_start"), bounds, "<", key, "slice"
    )
    if hot_df is not None:
        hot_blocks = assign_positions(hot_df, [key], order_by, block_rows).selectExpr(
            key, *order_by, f"pos - pos % {block_rows} AS block_start"
        )
        # A hot key matches several bounds; assign its blocks in order to the partitions they span.
        hot_blocks = _assign_range_index(hot_blocks, bounds, "<", key, "first_slice")
        hot_blocks = _assign_range_index(hot_blocks, bounds, "<=", key, "last_slice")
        partition_expr = f"least(first_slice + int(round(block_start / {partition_rows})), last_slice) AS slice"
        blocks = blocks.unionByName(
            hot_blocks.selectExpr(key, *order_by, "block_start", partition_expr)
        )
    block_cols = ["slice", key, "block_start"]
    return (
        blocks.repartitionById(len(bounds) + 1, "slice")
        .selectExpr(
            "*",
            f"block_start + row_number() OVER ({_window_spec(block_cols, order_by)}) AS seq",
        )
        .sortWithinPartitions(*block_cols, *map(asc_nulls_last, order_by))
        .select(key, "seq", *order_by)
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Sql], n: int) -> DataFrame:
    """Return the first `n` rows by the `order_by` expressions, with a 1-based rank `place`.

    Each task keeps only its local top rows, so the collected list never exceeds `n` entries.
    """
    top_df = df.orderBy(*[asc_nulls_last(expr(sql)) for sql in order_by]).limit(n)
    sorted_array = f"sort_array(collect_list({struct(rank=nulls_last_key(order_by), row='struct(*)')}))"
    ranked = top_df.selectExpr(f"posexplode({sorted_array}) AS (index, entry)")
    return ranked.selectExpr("index + 1 AS place", "entry.row.*")


def _compute_range_bounds(
    keys_df: DataFrame, sample: DataFrame, block_rows: int
) -> tuple[list, int]:
    """Return balanced range partition bounds (nulls first) and the estimated rows per partition."""
    spark = sample.sparkSession
    sample_size = sample.count()
    estimated_rows = sample_size / get_sample_fraction(block_rows)
    target_partitions = math.ceil(estimated_rows / (_BLOCKS_PER_SLICE * block_rows))
    num_partitions = min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, target_partitions),
    )
    if sample_size < num_partitions:
        # With so few sampled keys, the full table is small enough to use as the sample.
        sample, sample_size = keys_df, keys_df.count()
    subsample = sample.sample(
        min(1.0, _KEYS_PER_SLICE * num_partitions / max(sample_size, 1)), seed=1
    )
    keys = sorted(
        (row[0] for row in subsample.collect()), key=lambda x: (x is not None, x)
    )
    bounds = (
        [keys[len(keys) * i // num_partitions] for i in range(1, num_partitions)]
        if keys
        else []
    )
    return bounds, max(1, math.ceil(estimated_rows / num_partitions))


def _assign_range_index(
    df: DataFrame, bounds: list, operator: str, key: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the count of sorted bounds with `bound <operator> key`, by binary search."""
    null_count = bounds.count(None)
    bounds_array = array(map(literal, bounds[null_count:]))
    indexed = df.selectExpr("*", f"{bounds_array} AS bounds", f"0 AS {output_col}")
    for bit in reversed(range((len(bounds) - null_count).bit_length())):
        candidate = f"{output_col} + {1 << bit}"
        condition = f"get(bounds, {candidate} - 1) {operator} {key}"
        indexed = indexed.withColumn(
            output_col, expr(f"if({condition}, {candidate}, {output_col})")
        )
    null_key_index = null_count if operator == "<=" else 0
    index_expr = f"if(isnull({key}), {null_key_index}, {null_count} + {output_col})"
    return indexed.selectExpr(*df.columns, f"{index_expr} AS {output_col}")


def _window_spec(partition_by: Sequence[str], order_by: Sequence[str]) -> Sql:
    order_clause = "ORDER BY " + ", ".join(f"{name} NULLS LAST" for name in order_by)
    return (
        f"PARTITION BY {', '.join(partition_by)} {order_clause}"
        if partition_by
        else order_clause
    )


def _count_preceding_rows(partition_by: Sequence[str], order_by: Sequence[str]) -> Sql:
    return f"(sum(copies) OVER ({_window_spec(partition_by, order_by)} ROWS UNBOUNDED PRECEDING) - copies)"
