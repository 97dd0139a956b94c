"""Chart data for histograms, kernel density estimates and normal Q-Q plots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from eventfeat.functions import Sql, array, literal, named, struct
from eventfeat.functions.normal import normal_density, normal_inverse_survival
from eventfeat.operators.ranking import assign_positions
from eventfeat.operators.reshape import create_literal_table, union_all
from eventfeat.session import checkpoint

BINS = 10
DENSITY_POINTS = 100

# Frequency column in pre-aggregated tables: the number of source rows each row represents.
ROW_COUNT = "row_count"

# How far the density grid extends beyond the min and max values, in bandwidths.
_DENSITY_MARGIN = 3


def histograms(tables: Sequence[DataFrame], bins: int = BINS) -> DataFrame:
    """Compute an equal-width histogram for every column, with the column name as `series`.

    Bins span min to max, and the last bin includes its upper edge. Empty bins are kept, a constant
    column is centred in a range of width 1, and an all-null column produces no rows. One scan finds
    the bounds and another counts; neither shuffles more than one row per task. Pre-aggregated
    tables can supply frequencies in a `ROW_COUNT` column.
    """
    bounds = {}
    for name, low, high in union_all(map(_compute_bounds, tables)).dropna().collect():
        bounds[name] = (low, high) if low < high else (low - 0.5, high + 0.5)
    bin_counts = [
        _bin_counts(table, bounds, bins)
        for table in tables
        if bounds.keys() & table.columns
    ]
    schema = "series string, bin int, bin_lo double, bin_hi double, row_count bigint"
    return union_all(
        [create_literal_table(tables[0].sparkSession, schema, []), *bin_counts]
    )


def estimate_density(
    rows: DataFrame, column: str, num_points: int = DENSITY_POINTS, bins: int = BINS
) -> DataFrame:
    """Evaluate a column's Gaussian kernel density and normalised histogram on a uniform grid.

    The bandwidth follows Scott's rule. Each distinct value is evaluated once per grid point and
    aggregated map-side. The result is empty if the column has fewer than two distinct values.
    """
    values = _values(rows, column)
    count, low, high, std = values.selectExpr(
        "count(*)", "min(value)", "max(value)", "stddev_samp(value)"
    ).first()
    if low == high:
        schema = "point int, x double, density double, hist_density double"
        return create_literal_table(rows.sparkSession, schema, [])

    bandwidth = std * count ** (-1 / 5)
    start = low - _DENSITY_MARGIN * bandwidth
    end = high + _DENSITY_MARGIN * bandwidth
    kernel = normal_density(f"(x - value) / {literal(bandwidth)}")
    x_bin, value_bin = (
        _bin_index(name, literal(low), literal(high), bins) for name in ("x", "value")
    )
    in_same_bin = (
        f"x BETWEEN {literal(low)} AND {literal(high)} AND {x_bin} = {value_bin}"
    )
    density_exprs = named(
        density=f"sum(count * {kernel}) / {literal(count * bandwidth)}",
        hist_density=f"sum(if({in_same_bin}, count, 0)) / {literal(count * (high - low) / bins)}",
    )
    return (
        values.groupBy("value")
        .count()
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point")
        .selectExpr(
            "*",
            f"{literal(start)} + point * {literal(end - start)} / {num_points - 1} AS x",
        )
        .groupBy("point", "x")
        .agg(*density_exprs)
    )


def normal_qq(rows: DataFrame, column: str) -> DataFrame:
    """Return Q-Q plot data: each non-null value, its 1-based rank `place` and its normal quantile.

    The fitted line's `slope`, `intercept` and correlation `r` are repeated in every row. They are
    null if the column has fewer than two distinct values.
    """
    values = _values(rows, column)
    count = values.count()
    # Compute each quantile from the nearer tail so that the two halves are exactly symmetric.
    probability = _plotting_position(f"least(place, {count + 1} - place)", count)
    quantile = (
        f"sign(2 * place - {count + 1}) * {normal_inverse_survival('probability')}"
    )
    points = checkpoint(
        assign_positions(values, [], ["value"])
        .selectExpr("pos + 1 AS place", "value")
        .selectExpr("*", f"{probability} AS probability")
        .selectExpr("place", "value", f"{quantile} AS normal_quantile")
    )
    regr_args = "(value, normal_quantile)"
    regression = struct(
        slope=f"regr_slope{regr_args}",
        intercept=f"regr_intercept{regr_args}",
        r=f"try_divide(regr_sxy{regr_args}, sqrt(regr_sxx{regr_args} * regr_syy{regr_args}))",
    )
    fit = points.selectExpr(f"if(min(value) < max(value), {regression}, NULL)")
    return points.withColumn("fit", fit.scalar()).select(*points.columns, "fit.*")


def _values(rows: DataFrame, column: str) -> DataFrame:
    return rows.selectExpr(f"double({column}) AS value").filter("value IS NOT NULL")


def _compute_bounds(rows: DataFrame) -> DataFrame:
    bounds = array(
        struct(
            series=literal(name),
            low=f"double(min({name}))",
            high=f"double(max({name}))",
        )
        for name in rows.columns
        if name != ROW_COUNT
    )
    return rows.selectExpr(f"inline({bounds})")


def _bin_counts(
    rows: DataFrame, bounds: Mapping[str, tuple[float, float]], bins: int
) -> DataFrame:
    bin_exprs = {ROW_COUNT: ROW_COUNT if ROW_COUNT in rows.columns else "1L"}
    histogram_exprs = []
    for name in sorted(bounds.keys() & rows.columns):
        low, high = map(literal, bounds[name])
        bin_exprs[name] = (
            f"if(isnull({name}), NULL, {_bin_index(name, low, high, bins)})"
        )
        counts = array(
            f"sum(if({name} = {index}, {ROW_COUNT}, 0))" for index in range(bins)
        )
        histogram_exprs.append(
            struct(series=literal(name), low=low, high=high, counts=counts)
        )
    return (
        rows.select(*named(bin_exprs))
        .selectExpr(f"inline({array(histogram_exprs)})")
        .selectExpr("*", "posexplode(counts) AS (bin, row_count)")
        .selectExpr(
            "series",
            "bin",
            f"low + bin * (high - low) / {bins} AS bin_lo",
            f"low + (bin + 1) * (high - low) / {bins} AS bin_hi",
            "row_count",
        )
    )


def _bin_index(value: Sql, low: Sql, high: Sql, bins: int) -> Sql:
    return f"least(floor({bins} * ({value} - {low}) / ({high} - {low})), {bins - 1})"


def _plotting_position(rank: Sql, count: int) -> Sql:
    """Return Filliben's (1975) estimate of a uniform order statistic median (lower half only)."""
    min_probability = 1 - 0.5 ** (1 / max(count, 1))
    return f"if({rank} = 1, {literal(min_probability)}, ({rank} - 0.3175D) / ({count} + 0.365D))"
