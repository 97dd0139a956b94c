"""Pairwise correlations between the elements of a numeric array column."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventfeat.functions import Sql, array, literal
from eventfeat.operators.reshape import create_literal_table


def pairwise_correlations(
    df: DataFrame, values: Sql, names: Sequence[str]
) -> DataFrame:
    """Compute the Pearson `correlation` of each element pair (`name_a`, `name_b`) in `values`.

    Only the upper triangle is returned. The arrays must not contain nulls. Correlations are null
    for elements with fewer than two distinct values. Each task accumulates one Gram matrix, so no
    rows are shuffled.
    """
    vectors = df.select(array_to_vector(expr(values)).alias("values"))
    matrix = np.full((len(names), len(names)), np.nan)
    if len(vectors.take(2)) == 2:
        # MLlib treats a tiny variance as zero, so scale each element to unit range first.
        scaled = (
            MinMaxScaler(inputCol="values", outputCol="scaled")
            .fit(vectors)
            .transform(vectors)
        )
        matrix = Correlation.corr(scaled, "scaled").first()[0].toArray()

    # Serialize each matrix row as one string; a literal per pair would bloat the query plan.
    serialized_rows = [
        (index, name, " ".join(map(repr, matrix[index].tolist())))
        for index, name in enumerate(names)
    ]
    return (
        create_literal_table(
            df.sparkSession, "place int, name_a string, line string", serialized_rows
        )
        .selectExpr(
            "place", "name_a", "posexplode(split(line, ' ')) AS (other, number)"
        )
        .filter("other > place")
        .selectExpr(
            "name_a",
            f"{array(map(literal, names))}[other] AS name_b",
            "double(nullif(number, 'nan')) AS correlation",
        )
    )
