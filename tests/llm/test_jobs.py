"""Test the jobs against their reference SQL and on empty tables, and check their query plans."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from eventfeat.llm import jobs, jobs_sql
from eventfeat.llm.__main__ import JOBS, main
from tests.comparison import assert_tables_equal, run_sql

TABLES = ("documents", "pages", "benchmark", "labels")
JOBS_WITH_SQL = [name for name in JOBS if hasattr(jobs_sql, name.upper())]


@pytest.fixture(scope="module")
def empty_corpus_dir(corpus_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, corpus_dir, name):
    sql = getattr(jobs_sql, name.upper())
    assert_tables_equal(JOBS[name](spark, corpus_dir), run_sql(sql, corpus_dir))


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, name):
    assert JOBS[name](spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(
    "job", [jobs.balanced_shards, jobs.quality_rules, jobs.pii_sanitisation]
)
def test_sql_only_job_plans_have_no_python_operators_or_cross_joins(
    spark, corpus_dir, job, monkeypatch, capsys
):
    def explain_and_write(writer, path, write=DataFrameWriter.parquet):
        writer._df.explain()
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job(spark, corpus_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") > 1
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize("job", [jobs.substring_dedup, jobs.balanced_shards])
def test_result_survives_executor_loss(spark, corpus_dir, job):
    result = job(spark, corpus_dir)
    expected = sorted(result.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert sorted(result.collect()) == expected


def test_cli_writes_job_output(spark, corpus_dir, tmp_path):
    output = str(tmp_path / "overlap")
    main(["benchmark_decontamination", "--data", corpus_dir, "--output", output], spark)
    assert spark.read.parquet(output).where("contaminated").count() > 0
