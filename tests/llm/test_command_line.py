import pytest

from pacelake import workspace
from pacelake.llm import __main__ as command_line
from tests.support import get_data_dir


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "near_duplicate_documents" in capsys.readouterr().out


def test_writes_query_output_and_cleans_up_scratch_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda app_name: spark)
    monkeypatch.setattr(
        workspace, "shared_folder", lambda session: f"{tmp_path}/shared"
    )
    command_line.main(
        [
            "nearest_embeddings",
            "--data",
            get_data_dir("sf0.001"),
            "--output",
            f"{tmp_path}/nearest",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/nearest").columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
    assert not any(
        path.name.startswith("table-")
        for path in (tmp_path / "shared/pacelake").iterdir()
    )
