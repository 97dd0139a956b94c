import math
import statistics
from datetime import date, timedelta
from itertools import product

import pytest

from eventfeat.functions import is_in, literal, named
from eventfeat.functions.cadence import count_distinct_small, history_weeks
from eventfeat.functions.money import mask, unmask, unmask_or_zero
from eventfeat.functions.normal import normal_density, normal_inverse_survival
from eventfeat.functions.rowwise import one_hot, row_stats
from eventfeat.functions.times import age_days, hour_bucket, nearest_weeks
from eventfeat.snapshot import Snapshot, add_months
from tests.tables import BOUNDARY_TIMESTAMPS, parse_datetime


def evaluate(spark, expression, type_name, values):
    df = spark.createDataFrame([(value,) for value in values], f"x {type_name}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_literals_round_trip_through_sql(spark):
    values = [7, -7, 2**40, 0.1, 1e-300, True, 'it\'s a \\ "test"', date(2016, 2, 29)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_is_in_returns_false_for_empty_list(spark):
    assert evaluate(spark, is_in("x", []), "int", [1]) == [False]


def test_mask_unmask_round_trip(spark):
    amounts = [0, 1, 24, 499, 500, 123_456, 5**12 - 1]
    assert evaluate(spark, unmask(mask("x")), "bigint", amounts) == amounts


def test_invalid_values_unmask_to_null_or_zero(spark):
    values = [None, math.nan, math.inf, 30.0]
    assert evaluate(spark, unmask("x"), "double", values) == [None] * 4
    assert evaluate(spark, unmask_or_zero("x"), "double", values) == [0] * 4


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_age_days_counts_whole_days_in_any_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    ages = evaluate(
        spark, age_days("x", date(2016, 11, 1)), "timestamp_ntz", BOUNDARY_TIMESTAMPS
    )
    assert ages == [
        (parse_datetime("2016-11-01") - ts) // timedelta(days=1)
        for ts in BOUNDARY_TIMESTAMPS
    ]


def test_days_round_to_nearest_week(spark):
    days = range(-30, 100)
    assert evaluate(spark, nearest_weeks("x"), "int", days) == [
        round(day / 7) for day in days
    ]


def test_night_hours_map_to_last_two_buckets(spark):
    labels = evaluate(spark, hour_bucket("x", "loan"), "int", [*range(24), None])
    assert labels == [f"loan_hour_0{code}" for code in "651234" for _ in range(4)] + [
        None
    ]


def test_one_hot_encodes_unknown_and_null_categories_as_zeros(spark):
    df = spark.createDataFrame([(1,), (2,), (0,), (None,)], "sex int")
    encoded_df = df.select(*named(one_hot("sex", [1, 2])))
    assert [tuple(row) for row in encoded_df.collect()] == [
        (1, 0),
        (0, 1),
        (0, 0),
        (0, 0),
    ]


def test_row_stats_ignore_nulls(spark):
    cases = [
        row for row in product([None, 0, 5, 10**12], repeat=4) if set(row) != {None}
    ]
    df = spark.createDataFrame(cases, "a long, b long, c long, d long")
    for case, actual in zip(cases, df.select(*named(row_stats(df.columns))).collect()):
        values = [value for value in case if value is not None]
        assert actual.asDict() == pytest.approx(
            {
                "min": min(values),
                "max": max(values),
                "mean": statistics.mean(values),
                "std": statistics.stdev(values) if len(values) > 1 else 0,
                "count": len(values),
                "sum": sum(values),
                "median": statistics.median(values),
            }
        )


def test_distinct_count_spans_multiple_bitmap_words(spark):
    values = [0, 0, 1, 63, 64, 64, 65, 127, 128, 130]
    assert evaluate(spark, count_distinct_small("x", 130), "int", values) == [
        len(set(values))
    ]


def test_normal_distribution_matches_the_standard_library(spark):
    normal = statistics.NormalDist()
    tail_probs = [1e-30, 1e-12, 1e-5, 0.07, 0.075, 0.3, 0.5]
    z_scores = evaluate(spark, normal_inverse_survival("x"), "double", tail_probs)
    assert z_scores == pytest.approx(
        [-normal.inv_cdf(p) for p in tail_probs], rel=1e-14
    )
    densities = evaluate(spark, normal_density("x"), "double", z_scores)
    assert densities == pytest.approx([normal.pdf(z) for z in z_scores], rel=1e-12)


def test_snapshot_handles_year_boundary():
    snapshot = Snapshot(date(2017, 2, 1))
    assert snapshot.start == date(2016, 11, 1)
    assert snapshot.shifted(-2).cutoff == date(2016, 12, 1)
    assert add_months(date(2016, 12, 1), 1) == date(2017, 1, 1)
    assert history_weeks(snapshot.months) == 13


@pytest.mark.parametrize(
    ("cutoff", "months"), [(date(2016, 11, 2), 3), (date(2016, 11, 1), 0)]
)
def test_snapshot_rejects_mid_month_cutoff_or_empty_window(cutoff, months):
    with pytest.raises(ValueError):
        Snapshot(cutoff, months)


def test_string_literals_with_special_characters_round_trip(spark):
    strings = ["it's", "\\", "${spark.app.name}", "${#}", "$\\{a}", "\\${a}"]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings
