import inspect

import pytest

from eventfeat.cli import COMMON_OPTIONS, build_parser, main
from eventfeat.jobs import get_all_jobs
from eventfeat.plans.feature_tables import order_features
from eventfeat.snapshot import DEFAULT_SNAPSHOT
from tests.comparison import assert_tables_equal


def test_jobs_are_documented_and_parameters_map_to_cli_options():
    for name, job in get_all_jobs().items():
        parameters = set(inspect.signature(job).parameters)
        assert job.__doc__, name
        assert parameters <= {
            "spark",
            "data_dir",
            "snapshot",
            "settings",
            *COMMON_OPTIONS,
        }, name
    assert "next_month_forecast" in build_parser().format_help()


def test_writes_feature_table_for_custom_cutoff_and_refuses_overwrite(
    spark, example_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    args = [
        "--data",
        example_dir,
        "--work-dir",
        str(tmp_path / "work"),
        "--output",
        output_dir,
    ]
    main(["order_features", *args, "--cutoff", "2016-12-01"], spark)
    expected_df = order_features(spark, example_dir, DEFAULT_SNAPSHOT.shifted(1))
    assert_tables_equal(spark.read.parquet(output_dir), expected_df)

    with pytest.raises(SystemExit):
        main(["order_features", *args], spark)
    assert_tables_equal(spark.read.parquet(output_dir), expected_df)


def test_model_settings_are_passed_to_job(spark, shop_dir, tmp_path):
    output_dir = str(tmp_path / "folds")
    main(
        ["assign_folds", "--data", shop_dir, "--folds", "3", "--output", output_dir],
        spark,
    )
    assert {row.fold for row in spark.read.parquet(output_dir).collect()} == {0, 1, 2}


def test_prints_results_when_output_is_omitted(spark, example_dir, capsys):
    main(["top_users", "--data", example_dir, "--count", "1"], spark)
    assert capsys.readouterr().out.count("t_loan") == 1


def test_mid_month_cutoff_raises_usage_error(spark, example_dir, capsys):
    with pytest.raises(SystemExit):
        main(["loan_totals", "--data", example_dir, "--cutoff", "2016-11-15"], spark)
    assert "first day of a month" in capsys.readouterr().err
