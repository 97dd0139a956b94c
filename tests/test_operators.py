"""Test operators against brute-force results, using small blocks to exercise every hot-key path."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, zip_longest

import numpy as np
import pytest

from eventfeat.operators import hot_keys
from eventfeat.operators.bands import band_end, band_features
from eventfeat.operators.compare import compare_columns
from eventfeat.operators.distributions import estimate_density, histograms, normal_qq
from eventfeat.operators.hot_keys import split_hot_keys
from eventfeat.operators.ranking import (
    add_row_number_by_key,
    assign_positions,
    compute_sorted_runs,
)
from eventfeat.operators.reshape import join_features
from eventfeat.operators.statistics import (
    GROUP_STATS,
    exact_group_stats,
    large_group_stats,
)
from eventfeat.operators.thresholds import find_threshold_crossings
from tests.tables import parse_datetime

pytestmark = pytest.mark.usefixtures("many_partitions")

SMALL_BLOCK_ROWS = 50


@pytest.fixture(scope="module")
def skewed_rows():
    """Return rows with three hot keys: 0 (many distinct values), 1 (duplicate rows) and null."""
    rng = random.Random(3)

    def generate_rows(count, keys):
        parts = [1, 2, None]
        values = [None, *range(-20, 400)]
        return [
            (rng.choice(keys), rng.choice(parts), rng.choice(values))
            for _ in range(count)
        ]

    rows = (
        generate_rows(1000, [0])
        + [(1, 1, 5)] * 1000
        + generate_rows(700, [None])
        + generate_rows(900, range(2, 120))
    )
    rng.shuffle(rows)
    return rows


@pytest.fixture
def skewed(spark, skewed_rows):
    return spark.createDataFrame(skewed_rows, "key long, part int, value long")


def nulls_last(row):
    return [(value is None, value) for value in row]


def max_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    ("most", "expected"), [(2, {0, 1}), (hot_keys.MAX_HOT_KEYS, {0, 1, None})]
)
def test_split_hot_keys_preserves_all_rows(
    skewed, skewed_rows, monkeypatch, most, expected
):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", most)
    regular_rows, hot_rows = (
        df.collect() for df in split_hot_keys(skewed, "key", SMALL_BLOCK_ROWS)
    )
    assert {row.key for row in hot_rows} == expected
    assert Counter(map(tuple, regular_rows + hot_rows)) == Counter(skewed_rows)


def test_key_is_hot_when_it_exceeds_block_and_partition_size(spark, configure):
    """Key -1 has 1/3 of the rows and key -2 has 1/30."""
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, if(id % 30 = 1, -2, id)) AS key"
    )

    def count_rows_by_hot_key():
        return dict(split_hot_keys(df, "key")[1].groupBy("key").count().collect())

    assert count_rows_by_hot_key() == {-1: 300_000}
    configure("spark.sql.shuffle.partitions", "60")
    assert count_rows_by_hot_key() == {-1: 300_000, -2: 30_000}
    assert split_hot_keys(df, "key", block_rows=900_000)[1] is None


@pytest.mark.parametrize("block_rows", [SMALL_BLOCK_ROWS, hot_keys.BLOCK_ROWS])
def test_row_number_sorts_and_numbers_rows_per_key(skewed, skewed_rows, block_rows):
    key_counts, expected = Counter(), []
    for key, *rest in sorted(
        skewed_rows, key=lambda row: (row[0] is not None, nulls_last(row))
    ):
        key_counts[key] += 1
        expected.append((key, key_counts[key], *rest))
    assert (
        add_row_number_by_key(skewed, "key", ["part", "value"], block_rows).collect()
        == expected
    )


def test_row_number_balances_hot_keys_and_duplicates_across_partitions(skewed):
    numbered_df = add_row_number_by_key(
        skewed, "key", ["part", "value"], SMALL_BLOCK_ROWS
    )
    assert max_partition_share(numbered_df) < 0.2


@pytest.mark.parametrize(
    ("key", "scans"), [("id % 500", 2), ("if(id % 3 = 0, 7, id % 500)", 3)]
)
def test_row_number_scans_twice_plus_once_for_hot_keys(
    spark, tmp_path, rows_read, key, scans
):
    spark.range(6000).selectExpr(f"{key} AS key", "id").write.parquet(
        str(tmp_path / "log")
    )
    df = spark.read.parquet(str(tmp_path / "log"))
    scanned_rows = rows_read(
        lambda: add_row_number_by_key(df, "key", ["id"], SMALL_BLOCK_ROWS).collect()
    )
    assert scanned_rows == scans * 6000


def test_row_number_is_stable_after_executor_data_loss(spark, skewed):
    numbered_df = add_row_number_by_key(
        skewed, "key", ["part", "value"], SMALL_BLOCK_ROWS
    )
    expected = numbered_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert numbered_df.collect() == expected


def test_sorted_runs_are_consistent_and_balanced_without_exchange_reuse(
    spark, configure
):
    configure("spark.sql.exchange.reuse", "false")
    runs_df = compute_sorted_runs(spark.range(8000), [], ["id"])
    assert all(row.before == row.id for row in runs_df.collect())
    assert max_partition_share(runs_df) < 0.2


def test_assign_positions_without_keys_ranks_globally(skewed, skewed_rows):
    ranked_df = assign_positions(skewed, [], ["value"], SMALL_BLOCK_ROWS)
    values = sorted(((value,) for _, _, value in skewed_rows), key=nulls_last)
    assert sorted(ranked_df.collect()) == [
        (pos, value) for pos, (value,) in enumerate(values)
    ]
    assert max_partition_share(ranked_df) < 0.25


@pytest.mark.parametrize("block_rows", [SMALL_BLOCK_ROWS, hot_keys.BLOCK_ROWS])
def test_group_stats_are_exact_for_hot_and_regular_keys(
    skewed, skewed_rows, block_rows
):
    groups = defaultdict(list)
    for key, part, value in skewed_rows:
        if value is not None:
            groups[key, part].append(value)
    stats_df = exact_group_stats(skewed, "key", "part", "value", block_rows)
    actual = stats_df.collect()
    assert [dtype for _, dtype in stats_df.dtypes[2:]] == (
        ["bigint", "bigint", "double", "double", "bigint", "bigint", "double"]
    )
    assert Counter((row.key, row.part) for row in actual) == Counter(groups.keys())
    for row in actual:
        values = groups[row.key, row.part]
        std = statistics.stdev(values) if len(values) > 1 else None
        median = statistics.median(values)
        mean = statistics.mean(values)
        expected = [
            min(values),
            max(values),
            mean,
            std,
            len(values),
            sum(values),
            median,
        ]
        assert [row[stat] for stat in GROUP_STATS] == pytest.approx(expected)


def test_quantile_interpolation_matches_numpy(skewed, skewed_rows):
    probabilities = {"least": 0.0, "low": 0.013, "high": 0.77, "greatest": 1.0}
    for row in large_group_stats(skewed, ["key"], "value", probabilities).collect():
        values = [
            value
            for key, _, value in skewed_rows
            if key == row.key and value is not None
        ]
        expected = np.quantile(values, list(probabilities.values()))
        assert [row[name] for name in probabilities] == pytest.approx(expected)


def test_band_features_are_zero_for_key_outside_all_bands(spark):
    events_df = spark.createDataFrame(
        [(1, 0, 9), (1, 8, 9), (2, 3, 9)], "id int, age int, paid long"
    )
    features_df = band_features(events_df, "id", "age", "paid", "pay", edges=[0, 3, 7])
    assert sorted(features_df.collect()) == [
        (1, *[0] * 14),
        (2, 9, 9, 9, 0, 1, 9, 9, *[0] * 7),
    ]


def test_band_edges_must_be_strictly_increasing():
    with pytest.raises(ValueError, match="rising"):
        band_end("age", [0, 7, 7])


def test_histograms_match_numpy(spark):
    series = {"spread": [0.0, 0.05, 2.5, 2.5, 9.99, 10.0], "constant": [4.0, 4.0]}
    rows = list(zip_longest(*series.values(), []))
    df = spark.createDataFrame(rows, "spread double, constant double, unfilled int")
    bins = sorted(histograms([df]).collect())
    assert {row.series for row in bins} == set(series)
    for name, values in series.items():
        counts, edges = np.histogram(values)
        series_bins = [row for row in bins if row.series == name]
        assert [row.row_count for row in series_bins] == list(counts)
        assert [row.bin_lo for row in series_bins] + [
            series_bins[-1].bin_hi
        ] == pytest.approx(edges)


def test_density_estimate_is_empty_for_constant_column(spark):
    assert estimate_density(
        spark.createDataFrame([(2.0,), (2.0,), (None,)], "x double"), "x"
    ).isEmpty()


@pytest.mark.parametrize("size", [2, 7, 400])
def test_normal_qq_matches_brute_force(spark, size):
    rng = random.Random(size)
    values = sorted([0.0, *(round(rng.gauss(5, 1), 1) for _ in range(size - 1))])
    plotting_positions = [
        (rank - 0.3175) / (size + 0.365) for rank in range(1, size + 1)
    ]
    plotting_positions[0], plotting_positions[-1] = 1 - 0.5 ** (1 / size), 0.5 ** (
        1 / size
    )
    quantiles = [statistics.NormalDist().inv_cdf(p) for p in plotting_positions]
    slope, intercept = statistics.linear_regression(quantiles, values)
    expected_fit = (slope, intercept, statistics.correlation(quantiles, values))

    df = spark.createDataFrame(
        [(value,) for value in [None, *reversed(values)]], "x double"
    )
    actual = sorted(normal_qq(df, "x").collect())
    assert [(row.place, row.value) for row in actual] == list(
        enumerate(values, start=1)
    )
    assert [row.normal_quantile for row in actual] == pytest.approx(
        quantiles, abs=1e-12
    )
    assert all(
        (row.slope, row.intercept, row.r) == pytest.approx(expected_fit)
        for row in actual
    )
    assert size % 2 == 0 or str(actual[size // 2].normal_quantile) == "0.0"


@pytest.mark.parametrize("size", [0, 1, 3])
def test_normal_qq_fit_is_null_with_fewer_than_two_distinct_values(spark, size):
    actual = normal_qq(
        spark.createDataFrame([(4.0,)] * size, "x double"), "x"
    ).collect()
    assert [(row.slope, row.intercept, row.r) for row in actual] == [
        (None, None, None)
    ] * size


def test_threshold_crossings_match_running_total(spark):
    rng = random.Random(5)
    start = parse_datetime("2016-10-14")
    events = [
        (
            rng.randrange(30),
            start + timedelta(hours=rng.randrange(96)),
            rng.randrange(4),
        )
        for _ in range(600)
    ]
    limits = {key: rng.choice([0, 1, 12, 30, 1000, None]) for key in range(28)}
    expected = []
    for key, limit in limits.items():
        timestamps, amounts = zip(
            *sorted(
                (ts, amount) for event_key, ts, amount in events if event_key == key
            )
        )
        if limit is not None and sum(amounts) >= limit:
            crossed_at = next(
                ts
                for ts, total in zip(timestamps, accumulate(amounts))
                if total >= limit
            )
            expected.append((key, limit, sum(amounts), crossed_at))

    events_df = spark.createDataFrame(events, "id int, time timestamp_ntz, paid long")
    thresholds_df = spark.createDataFrame(
        list(limits.items()), "id int, threshold long"
    )

    def find_crossings(df):
        return find_threshold_crossings(df, ["id"], "time", "paid", thresholds_df)

    assert (
        sorted(find_crossings(events_df).drop("steps").dropna().collect()) == expected
    )
    is_late = "hour(time) % 2 = 0"
    summary_df = find_crossings(events_df.filter(f"NOT {is_late}"))
    assert summary_df.filter("size(steps) > threshold + 1").isEmpty()
    resumed_df = find_crossings(
        summary_df.selectExpr("id", "inline(steps)").union(events_df.filter(is_late))
    )
    assert sorted(resumed_df.drop("steps").dropna().collect()) == expected


def test_join_features_rejects_duplicate_column_names(spark):
    df = spark.range(1).selectExpr("id", "1 AS clicks")
    with pytest.raises(ValueError, match="clicks"):
        join_features(spark.range(1), [df, df], "id")


@pytest.mark.parametrize(
    "columns",
    [["2 AS b", "1 AS a"], ["1 AS a", "2L AS b"], ["1 AS a", "2 AS c"], ["1 AS a"]],
)
def test_compare_columns_rejects_schema_mismatch(spark, columns):
    training_df = spark.range(1).selectExpr("id", "1 AS a", "2 AS b")
    with pytest.raises(ValueError, match="differ"):
        compare_columns(
            "id", train=training_df, score=spark.range(1).selectExpr("id", *columns)
        )
