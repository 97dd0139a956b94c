"""Check physical plans for scalability regressions such as extra scans or shuffles."""

import re

import pytest

from eventfeat.features.activity import monthly_activity, compute_snapshot_totals
from eventfeat.features.clicks import click_features
from eventfeat.features.loans import loan_band_features, loan_features
from eventfeat.features.orders import order_features
from eventfeat.operators.ranking import add_row_number_by_key
from eventfeat.plans.clicks import click_cadence
from eventfeat.plans.loans import loan_term_shares
from eventfeat.snapshot import DEFAULT_SNAPSHOT as SNAPSHOT
from eventfeat.sources.deliveries import parse_lines
from eventfeat.sources.inputs import InputCatalog
from eventfeat.sources.schemas import CLICKS, DELIVERIES, LOANS, ORDERS, USERS

VOCABULARY = {"pid": range(1, 14), "param": range(43)}
CUTOFFS = [SNAPSHOT.shifted(offset) for offset in range(-2, 2)]

# Plan name -> (builder, input tables scanned once each, expected shuffle count).
PLANS = {
    "loans": (lambda *dfs: loan_features(*dfs, SNAPSHOT), [LOANS, USERS], 2),
    "bands": (lambda df: loan_band_features(df, SNAPSHOT), [LOANS], 1),
    "clicks": (lambda df: click_features(df, SNAPSHOT, VOCABULARY), [CLICKS], 1),
    "orders": (lambda df: order_features(df, SNAPSHOT), [ORDERS], 1),
    "months": (monthly_activity, [LOANS, CLICKS, ORDERS], 1),
    "timeline": (
        lambda df: add_row_number_by_key(df, "uid", ["click_time"]),
        [CLICKS],
        1,
    ),
    "lines": (parse_lines, [DELIVERIES], 1),
    "backfill": (
        lambda *dfs: compute_snapshot_totals(*dfs, CUTOFFS, SNAPSHOT.cutoff),
        [USERS, LOANS, CLICKS, ORDERS],
        4,
    ),
}


@pytest.fixture
def plan_of(capsys, configure):
    """Return a helper that captures physical plans, with auto-broadcast off to mimic large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PLANS)
def test_plan_has_expected_scan_and_shuffle_counts(spark, awkward_dir, plan_of, name):
    build, tables, expected_shuffles = PLANS[name]
    plan = plan_of(build(*map(InputCatalog(spark, awkward_dir).table, tables)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == len(tables)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == expected_shuffles
    )
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop|Broadcast", plan)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (click_cadence, "uid:bigint,click_time:timestamp_ntz"),
        (loan_term_shares, "uid:bigint,loan_time:timestamp_ntz,plannum:int"),
    ],
)
def test_feature_group_uses_column_pruning_and_predicate_pushdown(
    spark, example_dir, plan_of, job, columns
):
    plan = plan_of(job(spark, example_dir))
    assert f"ReadSchema: struct<{columns}>" in plan
    assert re.search(
        "PushedFilters: .*GreaterThanOrEqual.*2016-08-01.*LessThan.*2016-11-01", plan
    )
