"""Test cleanup of scratch tables in the shared folder."""

from pacelake import cli, workspace
from pacelake.storage import exists
from pacelake.workspace import scratch_tables, write_and_read_back


def test_context_manager_deletes_only_its_own_scratch_tables(spark, tmp_path):
    existing_df = write_and_read_back(spark.range(2))
    with scratch_tables(spark):
        scratch_df = write_and_read_back(existing_df.union(existing_df))
        scratch_files = scratch_df.inputFiles()
        result_df = write_and_read_back(scratch_df, f"{tmp_path}/result")
    assert scratch_files and not any(exists(spark, file) for file in scratch_files)
    assert (existing_df.count(), result_df.count()) == (2, 4)


def test_cli_command_writes_output_and_cleans_up_scratch_tables(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda app_name: spark)
    monkeypatch.setattr(
        workspace, "shared_folder", lambda session: f"{tmp_path}/shared"
    )
    cli.main(
        [
            "query",
            "--name",
            "lap_pace_by_weather",
            "--data",
            folders["sample"],
            "--output",
            f"{tmp_path}/pace",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/pace").count() > 0
    assert list((tmp_path / "shared/pacelake").iterdir()) == []
