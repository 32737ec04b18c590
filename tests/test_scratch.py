"""Test that jobs clean up their own scratch storage."""

from pathlib import Path

from tillhouse.runtime.filesystem import FileSystem
from tillhouse.runtime.scratch import materialize, releases_intermediates


def test_job_removes_only_its_own_intermediate_tables(spark):
    input_df = materialize(spark.range(3))
    intermediate_files = []

    @releases_intermediates
    def double_ids(df):
        intermediate_df = materialize(df.selectExpr("id * 2 AS id"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert sorted(double_ids(input_df).collect()) == [(0,), (2,), (4,)]
    assert (
        intermediate_files
        and not any(map(FileSystem(spark).exists, intermediate_files))
        and input_df.count() == 3
    )


def test_cleanup_preserves_non_temporary_folder(spark, tmp_path: Path):
    FileSystem(spark).remove_temporary_folder(str(tmp_path))
    assert tmp_path.exists()
