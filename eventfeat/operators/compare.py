"""Column-level table profiling and comparison."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from eventfeat.functions import array, literal, named, struct
from eventfeat.operators.reshape import create_literal_table


def column_counts(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type, row count and non-null count in one scan."""
    column_profiles = array(
        struct(
            column_name=literal(name),
            pos=literal(pos),
            data_type=literal(data_type),
            row_count="count(*)",
            non_null=f"count(`{name}`)",
        )
        for pos, (name, data_type) in enumerate(df.dtypes)
    )
    return df.selectExpr(f"inline({column_profiles})")


def require_same_columns(**tables: DataFrame) -> None:
    """Raise ValueError unless all tables have the same column names, types and order."""
    for pos, columns in enumerate(
        zip_longest(*[table.dtypes for table in tables.values()])
    ):
        if len(set(columns)) > 1:
            raise ValueError(
                f"the tables differ in column {pos}: {dict(zip(tables, columns))}"
            )


def compare_columns(key: str, **tables: DataFrame) -> DataFrame:
    """Compute `<table>_non_null` and `<table>_mean` for each table's numeric non-key columns."""
    require_same_columns(**tables)
    first_table = next(iter(tables.values()))
    positions = {
        field.name: pos
        for pos, field in enumerate(first_table.schema)
        if field.name != key and isinstance(field.dataType, NumericType)
    }
    profile = create_literal_table(
        first_table.sparkSession,
        "index int, column_name string, pos int",
        [(index, name, pos) for index, (name, pos) in enumerate(positions.items())],
    )
    # Long format needs only two aggregate functions; hundreds would exceed codegen limits.
    values = array(f"double(`{name}`)" for name in positions)
    for name, table in tables.items():
        count_col = f"{name}_non_null"
        mean_col = f"{name}_mean"
        stats = (
            table.selectExpr(f"posexplode({values}) AS (index, value)")
            .groupBy("index")
            .agg(*named({count_col: "count(value)", mean_col: "avg(value)"}))
        )
        profile = profile.join(stats, "index", "left").fillna(0, [count_col])
    return profile.drop("index")
