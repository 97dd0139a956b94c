"""Helpers to join, union and unpivot DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from eventfeat.functions import Sql, array, literal


def create_literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from SQL literals, without requiring a Python worker."""
    records = array(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"SELECT inline(CAST({records} AS array<struct<{schema}>>))")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def union_labelled(tables: Mapping[str | int, DataFrame], label: str) -> DataFrame:
    """Apply `union_all`, adding a leading `label` column that identifies each row's source."""
    return union_all(
        table.selectExpr(f"{literal(name)} AS {label}", "*")
        for name, table in tables.items()
    )


def unpivot_measures(
    df: DataFrame,
    measures: Mapping[str, Sql] | Sequence[str],
    label: str = "series",
    value: str = "value",
    value_type: str = "double",
    keep: Sequence[Sql] = (),
) -> DataFrame:
    """Unpivot to one row per input row and non-null measure, producing all series in one scan.

    `measures` is a list of column names or a mapping from series name to SQL expression.
    """
    if not isinstance(measures, Mapping):
        measures = {name: name for name in measures}
    wide_df = df.selectExpr(
        *keep,
        *[f"CAST({sql} AS {value_type}) AS `{name}`" for name, sql in measures.items()],
    )
    long_df = wide_df.unpivot(wide_df.columns[: len(keep)], None, label, value)
    return long_df.filter(f"{value} IS NOT NULL")


def join_features(spine: DataFrame, tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join tables with at most one row per key onto a spine, preserving column order.

    All joins use the same join key, so the spine is shuffled at most once. Duplicate non-key column
    names raise ValueError.
    """
    name_counts = Counter(
        name for table in (spine, *tables) for name in table.columns if name != key
    )
    duplicates = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicates:
        raise ValueError(f"feature tables share column names: {duplicates}")
    # Pack each table into a struct so later joins copy it as a block instead of column by column.
    struct_cols = [f"part_{i}" for i in range(len(tables))]
    joined = spine
    for struct_col, table in zip(struct_cols, tables):
        packed = table.selectExpr(key, f"struct(* EXCEPT ({key})) AS {struct_col}")
        joined = joined.join(packed, key, "left")
    return joined.selectExpr(
        *spine.columns, *[f"{struct_col}.*" for struct_col in struct_cols]
    )
