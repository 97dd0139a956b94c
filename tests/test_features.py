"""Test features against hand-computed values and check feature table invariants."""

import random
from datetime import date, datetime

import pytest

from eventfeat.features import clicks as click_definitions
from eventfeat.features import select_feature_groups
from eventfeat.features.loans import loan_band_features, summarize_loans, term_shares
from eventfeat.features.vocabulary import collect_vocabulary, fit_vocabulary
from eventfeat.plans.clicks import click_cadence
from eventfeat.plans.feature_tables import (
    loan_features,
    scoring_matrix,
    training_matrix,
)
from eventfeat.plans.orders import discount_ratio
from eventfeat.snapshot import DEFAULT_SNAPSHOT, Snapshot
from eventfeat.sources.inputs import read_table
from eventfeat.sources.schemas import CLICKS, EVENT_TIME_COLUMNS, LOANS
from tests.comparison import assert_tables_equal
from tests.tables import make_edge_case_tables, masked, write_tables

# Expected value of each feature for users 1 and 2 of the worked example.
EXPECTED_FEATURES = {
    "credit_limit": (624, 124),
    "day": (305, 109),
    "week": (44, 16),
    "sex_2": (0, 1),
    "loan_amount": (3920, 124),
    "plannum": (23, 1),
    "distance_time_weight": (2.701923, 0.142857),
    "loan_weight": (3247.538462, 17.714286),
    "per_month_plannum": (7.666667, 1),
    "per_month_amount": (1306.666667, 124),
    "repay": (496.333333, 0),
    "loan_sum_month": (3, 1),
    "loan_continue_m1m2": (1, 0),
    "loan_continue_m1m3": (1, 1),
    "loan_continue_m2m3": (1, 0),
    "loan_continue_all": (1, 0),
    "month_min": (124, 124),
    "month_max": (3172, 124),
    "month_std": (1634.656335, 0),
    "month_median": (624, 124),
    "loan_hour_03": (0, 1),
    "loan_hour_06": (0.2, 0),
    "diff_week": (0, 6),
    "per_loan_time_interval": (3, 7),
    "exceed_per_interval": (-3, -1),
    "new_limit": (3124, 124),
    "loan_exceed_m1": (-500, -124),
    "loan_exceed_m2": (0, 0),
    "loan_exceed_m3": (2548, -124),
    "active_loan_distance": (32, 10),
    "plannum_01": (0.4, 1),
    "plannum_sum": (5, 1),
    "buy_weight": (0.590909, 1.1),
    "real_buy_weight": (20.363636, 124),
    "real_pay": (224, 124),
    "discount_ratio": (0.397849, 0),
    "real_pay_std": (158.391919, 87.681241),
    "real_pay_median": (112, 62),
    "real_pay_count": (2, 2),
    "interval_weight": (1.083333, 1),
    "pid_shares": ([0.5, 0.25], [0, 0.5]),
    "param_shares": ([0.5, 0.25], [0, 0.5]),
    "click_hour_04": (1, 0),
    "per_hour_click06": (0, 1),
    "click_month_median": (1.5, 1),
    "click_month_std": (0.707107, 0),
    "last_click_interval": (1, 0),
    "per_interval": (10, 13),
    "exceed_interval": (9, 13),
    "loan_3_sum": (3124, 0),
    "loan_7_sum": (24, 0),
    "loan_42_median": (0, 124),
    "loan_56_count": (1, 0),
    "loan_84_sum": (0, 0),
    "label": (masked(248), None),
}


def collect_by_uid(df):
    return {row.uid: row for row in df.collect()}


@pytest.fixture(scope="module")
def worked_matrix(spark, example_dir):
    return collect_by_uid(training_matrix(spark, example_dir))


@pytest.mark.parametrize("feature", EXPECTED_FEATURES)
def test_feature_matches_hand_computed_value(worked_matrix, feature):
    for uid, expected in enumerate(EXPECTED_FEATURES[feature], start=1):
        assert worked_matrix[uid][feature] == pytest.approx(expected, abs=1e-6)


def test_users_without_history_keep_a_row_with_null_event_features(worked_matrix):
    assert sorted(worked_matrix) == [1, 2, 3, 4]
    non_null_columns = {
        name for name, value in worked_matrix[4].asDict().items() if value is not None
    }
    assert non_null_columns == {
        "uid",
        "age",
        "credit_limit",
        "day",
        "week",
        "sex_1",
        "sex_2",
        "label",
    }


def test_band_edges_and_loan_terms_are_configurable(spark, example_dir):
    loans_df = read_table(spark, example_dir, LOANS)
    band_row = collect_by_uid(
        loan_band_features(loans_df, DEFAULT_SNAPSHOT, edges=[-1, 3, 90])
    )[1]
    assert (band_row.loan_3_sum, band_row.loan_90_count) == (3148, 3)
    shares_df = select_feature_groups(
        summarize_loans(loans_df, DEFAULT_SNAPSHOT, [6, 24]), term_shares([6, 24])
    )
    assert collect_by_uid(shares_df)[1] == (1, 0.2, 0, 5)


def test_legacy_feature_formulas(spark, example_dir):
    cadence = collect_by_uid(click_cadence(spark, example_dir))
    assert [tuple(cadence[uid])[4:] for uid in (1, 2)] == [(4, 3, 13), (13, 13, 13)]
    ratios = collect_by_uid(discount_ratio(spark, example_dir))
    assert [ratios[uid].discount_ratio_as_written for uid in (1, 2)] == [225, 0]


def test_features_ignore_row_order_and_events_outside_history_window(
    spark, awkward_dir, tmp_path
):
    def is_in_history_window(row):
        event_date = row[1].date() if isinstance(row[1], datetime) else row[1]
        return (
            event_date is not None
            and DEFAULT_SNAPSHOT.start <= event_date < DEFAULT_SNAPSHOT.cutoff
        )

    for name, rows in make_edge_case_tables().items():
        filtered_rows = list(
            filter(is_in_history_window, rows) if name in EVENT_TIME_COLUMNS else rows
        )
        random.Random(0).shuffle(filtered_rows)
        for file_index in range(3):
            write_tables(tmp_path, {name: filtered_rows[file_index::3]})
    assert_tables_equal(
        training_matrix(spark, str(tmp_path)), training_matrix(spark, awkward_dir)
    )


def test_scoring_uses_training_schema_and_vocabulary(spark, awkward_dir):
    training_df = training_matrix(spark, awkward_dir)
    scoring_df = scoring_matrix(spark, awkward_dir)
    assert scoring_df.dtypes == training_df.drop("label").dtypes
    # Page 8 is clicked only in August and page 9 only in November.
    assert (
        len(collect_by_uid(scoring_df)[2].pid_shares)
        == len(collect_by_uid(training_df)[2].pid_shares)
        == 5
    )
    assert collect_by_uid(scoring_df)[2].pid_shares[-1] == 0


def test_longer_history_window_has_one_column_per_month(spark, example_dir):
    user_row = collect_by_uid(
        loan_features(spark, example_dir, Snapshot(date(2017, 1, 1), months=5))
    )[1]
    assert [user_row[f"loan_exceed_m{month}"] for month in range(1, 6)] == [
        -500,
        0,
        2548,
        -376,
        -624,
    ]
    assert (
        user_row.loan_sum_month,
        user_row.loan_continue_m4m5,
        user_row.month_median,
    ) == (4, 0, 436)


def test_large_vocabulary_path_matches_inline_path(spark, awkward_dir, monkeypatch):
    clicks_df = read_table(spark, awkward_dir, CLICKS)
    vocabulary = fit_vocabulary(clicks_df, DEFAULT_SNAPSHOT)
    next_snapshot = DEFAULT_SNAPSHOT.shifted(1)
    inline_df = click_definitions.click_features(clicks_df, next_snapshot, vocabulary)
    monkeypatch.setattr(click_definitions, "MAX_INLINE_CODES", 0)
    assert_tables_equal(
        click_definitions.click_features(clicks_df, next_snapshot, vocabulary),
        inline_df,
    )


def test_oversized_vocabulary_raises_instead_of_truncating(spark):
    codes_df = spark.range(4).selectExpr("'pid' AS field", "id AS code")
    with pytest.raises(ValueError, match="too many"):
        collect_vocabulary(codes_df, max_codes=3)
