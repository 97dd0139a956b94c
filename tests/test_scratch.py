"""Test that staged tables round-trip unchanged and scratch directories are cleaned up."""

from contextlib import suppress

import pytest

from eventfeat.sources.folders import Location
from eventfeat.sources.scratch import scratch_space


@pytest.mark.parametrize("count", [0, 9])
def test_partitioned_staging_preserves_schema_and_nulls(spark, count):
    df = spark.range(count).selectExpr("nullif(string(id % 3), '0') AS part", "id")
    with scratch_space(spark) as scratch:
        staged_df = scratch.stage(df, partition_by=["part"])
        assert staged_df.dtypes == df.dtypes
        assert staged_df.orderBy("id").collect() == df.collect()
    assert not scratch.folder.exists()


def test_cleanup_on_error_removes_only_the_temporary_subfolder(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with suppress(KeyError), Location(
        spark, str(tmp_path)
    ).temporary_subfolder() as temp_dir:
        (temp_dir / "file").write_bytes(b"x")
        raise KeyError
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]
