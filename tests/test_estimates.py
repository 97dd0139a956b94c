"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from eventfeat.operators.sketches import (
    estimate_distinct_counts,
    approx_heavy_hitters,
    estimate_percentiles,
)
from eventfeat.plans.common_sql import ALL_EVENTS
from eventfeat.plans.profile.estimates import (
    MONEY_COLUMNS,
    approx_active_users,
    approx_heavy_clickers,
    approx_percentiles,
)
from tests.comparison import run_sql

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_approx_active_users_within_error_bounds(spark, data_dir):
    expected = query_exact_rows(
        f"""SELECT table_name, period, count(*), count(DISTINCT uid)
        FROM (SELECT *, unnest(['all', strftime(time, '%Y-%m')]) AS period FROM {ALL_EVENTS})
        WHERE period IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    actual = sorted(approx_active_users(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_approx_percentiles_within_error_bounds(spark, data_dir):
    actual = sorted(approx_percentiles(spark, data_dir).collect())
    for table, columns in MONEY_COLUMNS.items():
        for column in columns:
            sql = (
                f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY ALL"
            )
            values = [value for (value,) in query_exact_rows(sql, data_dir)]
            rows = [row for row in actual if row.series == column]
            assert [row.pct for row in rows] == list(range(1, 100))
            assert {row.n for row in rows} == {len(values)}
            assert [row.value for row in rows] == sorted(row.value for row in rows)
            for _, pct, row_count, value in rows:
                lower_rank = bisect_left(values, value)
                upper_rank = bisect_right(values, value)
                assert lower_rank < upper_rank
                assert lower_rank <= (pct / 100 + 0.001) * row_count + 1
                assert upper_rank >= (pct / 100 - 0.001) * row_count - 1


def test_approx_heavy_clickers_within_error_bounds(spark, data_dir):
    counts = dict(
        query_exact_rows("SELECT uid, count(*) FROM t_click GROUP BY uid", data_dir)
    )
    total = sum(counts.values())
    actual = approx_heavy_clickers(spark, data_dir).collect()
    assert {uid for uid in counts if counts[uid] > 0.001 * total} <= {
        row.uid for row in actual
    }
    for uid, estimate, reported_total in actual:
        assert counts[uid] >= 0.0005 * total
        assert abs(estimate - counts[uid]) <= 0.0005 * total
        assert reported_total == total


def test_estimates_handle_empty_tables(spark, empty_dir):
    expected_totals = [
        (table, "all", 0, 0) for table in ("t_click", "t_loan", "t_order")
    ]
    assert sorted(approx_active_users(spark, empty_dir).collect()) == expected_totals
    assert approx_percentiles(spark, empty_dir).isEmpty()
    assert approx_heavy_clickers(spark, empty_dir).isEmpty()


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    """Key -1 has 0.11% of the rows and key -2 has 0.04%; every other key occurs once."""
    row_count = 1_000_000
    key_expr = "CASE WHEN id % 10000 < 11 THEN -1 WHEN id % 10000 < 15 THEN -2 ELSE id END AS key"
    df = spark.range(0, row_count, 1, 16).selectExpr(
        key_expr, f"double(id * 7919 % {row_count}) AS place"
    )

    [(heavy_hitter, estimate, _)] = approx_heavy_hitters(df, "key", 0.001).collect()
    assert heavy_hitter == -1 and abs(estimate - 1100) <= 500
    for row in estimate_percentiles([df.select("place")]).collect():
        assert abs(row.value - row.pct / 100 * row_count) <= 0.001 * row_count
    total_row = (
        estimate_distinct_counts(df, "key", "key % 2").filter("is_total").first()
    )
    assert total_row.estimate == pytest.approx(row_count - 1498, rel=0.03)
