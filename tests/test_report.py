import pytest

from eventfeat.plans.profile import reconciliation
from eventfeat.plans.profile.overview import input_previews
from eventfeat.plans.profile.report import profile_report
from eventfeat.sources.schemas import CLICKS, LOAN_SUMS
from tests.tables import WORKED_EXAMPLE, write_tables


def collect_report_metrics(spark, data_dir):
    rows = profile_report(spark, data_dir).collect()
    metrics = {(row.section, row.subject, row.metric): row.value for row in rows}
    assert len(metrics) == len(rows)
    return metrics


def test_report_metrics_match_worked_example(spark, example_dir):
    expected = {
        ("columns", "t_order / price / double", "non_null"): 3,
        ("measures", "t_user / age", "q25"): 28.75,
        ("activity", "t_loan", "rows_per_user"): 3,
        ("frequencies", "pid / 1", "row_count"): 3,
        ("busiest_users", "t_loan / 1", "row_count"): 7,
        ("monthly_borrowers", "2016-09-01", "borrowers"): 2,
        ("histograms", "age / 9", "row_count"): 1,
        ("daily_activations", "5", "day_count"): 4,
        ("label_keys", "all", "one_row_per_user"): 1,
        ("label_density", "0", "hist_density"): 0,
        ("label_outliers", "all", "row_count"): 0,
        ("reconciliation", "all", "agreeing_users"): 2,
        ("reconciliation_gaps", "decoded_diff / 5", "users"): 2,
        ("mask_bases", "5", "place"): 1,
        ("limit_use", "2016-09-01", "reached"): 2,
    }
    metrics = collect_report_metrics(spark, example_dir)
    assert {key: metrics.get(key) for key in expected} == expected
    assert round(metrics["label_normality", "all", "r"], 9) == 1


def test_report_on_empty_tables(spark, empty_dir):
    assert (
        collect_report_metrics(spark, empty_dir)["activity", "t_click", "row_count"]
        == 0
    )


def test_report_scans_clicks_three_times_and_reconciles_once(
    spark, tmp_path, rows_read, monkeypatch
):
    def reconcile_once(*args, original_reconcile=reconciliation.reconciled):
        monkeypatch.setattr(
            reconciliation, "reconciled", lambda *_: pytest.fail("a second time")
        )
        return original_reconcile(*args)

    monkeypatch.setattr(reconciliation, "reconciled", reconcile_once)
    clicks = WORKED_EXAMPLE[CLICKS] * 2000
    data_dir = write_tables(tmp_path, {**WORKED_EXAMPLE, CLICKS: clicks})
    assert rows_read(lambda: profile_report(spark, data_dir)) // len(clicks) == 3


def test_single_table_preview_keeps_duplicates_and_sorts_nulls_last(spark, tmp_path):
    totals = [(2, 11, 1.0), (1, None, 0.5), (1, 11, None), (1, 11, 3.0), (1, 11, 3.0)]
    preview_df = input_previews(
        spark, write_tables(tmp_path, {LOAN_SUMS: totals}), [LOAN_SUMS], 4
    )
    expected = [
        (LOAN_SUMS, row_number, *row)
        for row_number, row in enumerate(totals[:0:-1], start=1)
    ]
    assert preview_df.collect() == expected
