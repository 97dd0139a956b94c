"""Test that each job with a reference SQL query returns the same result as that query."""

import importlib

import pytest

from eventfeat.jobs import get_all_jobs
from tests.comparison import assert_tables_equal, run_sql

# Sketch, model and report jobs have no reference SQL; other test modules cover them.
JOBS_WITHOUT_SQL = {
    "approx_active_users",
    "approx_heavy_clickers",
    "approx_percentiles",
    "assign_folds",
    "cv_rmse",
    "early_stopping_curve",
    "feature_correlations",
    "feature_group_ablation",
    "feature_importance",
    "forecast_backtest",
    "held_out_predictions",
    "label_normal_qq",
    "matrix_build_report",
    "next_month_forecast",
    "profile_report",
    "score_with_saved_models",
    "train_until_early_stop",
}


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in get_all_jobs() if name not in JOBS_WITHOUT_SQL]
)
def test_job_matches_reference_sql(spark, request, name, tables):
    job = get_all_jobs()[name]
    data_dir = request.getfixturevalue(tables)
    sql = getattr(importlib.import_module(f"{job.__module__}_sql"), name.upper())
    assert_tables_equal(job(spark, data_dir), run_sql(sql, data_dir))
