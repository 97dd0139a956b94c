"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of raw data.

Each input split produces a sketch, so a very large table can yield a million of them. They are
merged in two stages so that no single task has to fetch them all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from eventfeat.functions import Sql, array, literal, named, struct
from eventfeat.operators.reshape import create_literal_table, union_all

NUM_MERGE_TASKS = 512

# 2**15 HyperLogLog registers give distinct counts a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15

# This KLL sketch size keeps the normalised rank error within 0.02% at 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384


def estimate_distinct_counts(rows: DataFrame, key: str, group_expr: Sql) -> DataFrame:
    """Return the exact `row_count` and a distinct-key `estimate` per group (`part`) and overall.

    The grand total row, flagged by `is_total`, merges the group sketches without a second scan.
    """
    sketches = _group_by_merge_task(
        rows.selectExpr(key, f"{group_expr} AS part"), "part"
    ).agg(
        *named(
            row_count="count(*)",
            sketch=f"hll_sketch_agg({key}, {DISTINCT_SKETCH_BITS})",
        )
    )
    merge_exprs = named(
        is_total="grouping(part) = 1",
        row_count="sum(row_count)",
        estimate="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    # A rollup of empty input has no grand total row, so add a placeholder and filter it out after.
    placeholder = create_literal_table(rows.sparkSession, "row_count bigint", [(0,)])
    counts = union_all([sketches, placeholder]).rollup("part").agg(*merge_exprs)
    return counts.filter("is_total OR row_count > 0")


def estimate_percentiles(tables: Sequence[DataFrame]) -> DataFrame:
    """Estimate percentiles 1-99 of each non-empty double column as `series`, `pct`, `n`, `value`."""
    probabilities = array(literal(pct / 100) for pct in range(1, 100))
    quantiles = (
        f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch), {probabilities})"
    )
    return (
        union_all(map(_build_quantile_sketches, tables))
        .groupBy("series")
        .agg(*named(n="sum(n)", marks=quantiles))
        .selectExpr("series", "n", "posexplode(marks) AS (index, value)")
        .selectExpr("series", "index + 1 AS pct", "n", "value")
    )


def approx_heavy_hitters(rows: DataFrame, key: str, support: float) -> DataFrame:
    """Return frequent keys with an `estimate` of their row count and the exact `total` row count.

    Every key whose fraction of rows exceeds `support` is reported, and none below `support / 2`.
    A frequent-items sketch with k counters has an error of at most 3.5 / k of the rows, which is
    kept below `support / 4`. The reporting threshold is `0.75 * support`.
    """
    num_counters = math.ceil(16 / support)
    num_candidates = math.ceil(2 / support)
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_candidates})"
    return (
        _group_by_merge_task(rows.select(key))
        .agg(
            *named(
                n="count(*)", sketch=f"approx_top_k_accumulate({key}, {num_counters})"
            )
        )
        # Without a grouping key, Spark would also combine empty partitions, which fails.
        .groupBy(*named(whole_table="true"))
        .agg(*named(top=top_k, total="sum(n)"))
        .selectExpr(f"inline(top) AS ({key}, estimate)", "total")
        .filter(f"estimate > {literal(0.75 * support)} * total")
    )


def _build_quantile_sketches(rows: DataFrame) -> DataFrame:
    sketches = array(
        struct(
            series=literal(name),
            n=f"count({name})",
            sketch=f"kll_sketch_agg_double({name}, {QUANTILE_SKETCH_SIZE})",
        )
        for name in rows.columns
    )
    partial_sketches = _group_by_merge_task(rows).agg(*named(sketches=sketches))
    return partial_sketches.selectExpr("inline(sketches)").filter("n > 0")


def _group_by_merge_task(rows: DataFrame, *keys: str) -> GroupedData:
    """Assign each input split to one merge task, so it still emits a single sketch per group."""
    merge_task_id = f"spark_partition_id() % {NUM_MERGE_TASKS}"
    return rows.selectExpr("*", f"{merge_task_id} AS merger").groupBy("merger", *keys)
