"""Row-wise expressions: indicators, ratios and small-sample statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from eventfeat.functions import Sql, array


def or_zero(value: Sql) -> Sql:
    """Replace null with 0."""
    return f"coalesce({value}, 0)"


def safe_divide(numerator: Sql, denominator: Sql) -> Sql:
    """Return `numerator / denominator`, or 0 if the result is undefined."""
    return or_zero(f"try_divide({numerator}, {denominator})")


def total(values: Iterable[Sql]) -> Sql:
    """Sum one or more values."""
    return f"({' + '.join(values)})"


def one_hot(column: str, codes: Iterable[int]) -> dict[str, Sql]:
    """One-hot encode a column as `<column>_<code>`. Null or unlisted codes produce all zeros."""
    return {f"{column}_{code}": f"int({column} <=> {code})" for code in codes}


def nulls_last_key(values: Iterable[Sql]) -> Sql:
    """Build a composite sort key with nulls last; a plain struct sorts nulls first."""
    return f"struct({', '.join(f'isnull({value}), {value}' for value in values)})"


def count_non_null(values: Iterable[Sql]) -> Sql:
    """Count the non-null values."""
    return total(f"int(isnotnull({value}))" for value in values)


def row_stats(columns: Sequence[str]) -> dict[str, Sql]:
    """Compute row-wise statistics over a few columns, ignoring nulls.

    At least one column must be non-null. With one column per month, null for months without
    events, this gives statistics over active months without a second aggregation. `std` is the
    sample standard deviation, or 0 for a single value.
    """
    values = array(columns)
    count = count_non_null(columns)
    row_sum = total(map(or_zero, columns))
    mean = f"({row_sum} / {count})"
    sum_of_squares = total(or_zero(f"pow({column} - {mean}, 2)") for column in columns)
    sorted_desc = f"sort_array({values}, false)"
    middle_values = [
        f"get({sorted_desc}, shiftright({n}, 1))" for n in (f"{count} - 1", count)
    ]
    return {
        "min": f"array_min({values})",
        "max": f"array_max({values})",
        "mean": mean,
        "std": f"sqrt({safe_divide(sum_of_squares, f'{count} - 1')})",
        "count": f"bigint({count})",
        "sum": row_sum,
        "median": total(f"{value} / 2" for value in middle_values),
    }
