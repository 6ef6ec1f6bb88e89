"""Tests for training file ingestion and the feature job modes not covered by the built-in queries."""

import pytest

from pacelake.plans.features.averages import with_averages
from pacelake.plans.features.training import (
    FEATURES,
    LABEL,
    read_training_exports,
    read_training_files,
)
from tests.support import collect_sorted_rows, create_df

HEADER = ",".join(["row_id", "race_id", *FEATURES])


def make_csv_row(row_id, driver):
    return f"{row_id},1,Bel_2024,Bel,NaN,2.5,,{driver},7,Team,1,1,1,1,0,1,0"


@pytest.fixture
def read_with_labels(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        f"{HEADER},{LABEL}\n{make_csv_row(1, 'ANA')},90000\n"
    )
    (tmp_path / "test").mkdir()
    quoted_driver = '"Borg, ""Jr."""'
    (tmp_path / "test/a.csv").write_text(
        f"{HEADER}\n{make_csv_row(30, quoted_driver)}\n"
    )
    (tmp_path / "test/b.csv").write_text(
        f"{HEADER}\n{make_csv_row(10, '')}\n{make_csv_row(20, 'CEE')}\n"
    )

    def read(*labels):
        (tmp_path / "labels.csv").write_text("\n".join([f"line_no,{LABEL}", *labels]))
        paths = [str(tmp_path / name) for name in ("train.csv", "test", "labels.csv")]
        return read_training_files(spark, *paths)

    return read


def test_labels_are_joined_to_test_rows_across_files(read_with_labels):
    assert collect_sorted_rows(
        read_with_labels("1,81", "2,", "3,83"),
        "row_id",
        "data_split",
        "driver",
        "latitude",
        LABEL,
    ) == [
        (1, "train", "ANA", None, 90000),
        (10, "test", None, None, 81),
        (20, "test", "CEE", None, None),
        (30, "test", 'Borg, "Jr."', None, 83),
    ]


@pytest.mark.parametrize(
    "labels", [("1,81", "2,82"), ("1,81", "1,82", "3,83"), ("1,1", "2,2", "3,3", "4,4")]
)
def test_read_fails_when_labels_do_not_match_test_rows(read_with_labels, labels):
    with pytest.raises(ValueError, match="3 test rows"):
        read_with_labels(*labels)


@pytest.fixture
def read_plain_files(spark, tmp_path):
    def make_export_row(driver):
        return make_csv_row(0, driver).split(",", 2)[2]

    def read(*label_files, last_record=make_export_row("CEE")):
        header = ",".join(FEATURES)
        files = {
            "train/a.csv": f"race_date,race_time,{header},{LABEL}\r\n2024-05-05,14:00,{make_export_row('ANA')},90000\r\n",
            "test/b.csv": f"{header}\n{make_export_row('BOR')}\n{make_export_row('BOR')}\n{last_record}\n",
            "test/a.csv": f"{header}\r\n{make_export_row('')}",
        } | {
            f"labels/{index}.csv": f"{LABEL}\n{labels}"
            for index, labels in enumerate(label_files)
        }
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(content.encode())
        return read_training_exports(
            spark, *(str(tmp_path / name) for name in ("train", "test", "labels"))
        )

    return read


def test_read_exports_aligns_labels_by_position_including_nulls(read_plain_files):
    assert collect_sorted_rows(
        read_plain_files('81\r\n\r\n""\n', '"84"'),
        "data_split",
        "row_id",
        "driver",
        LABEL,
    ) == [
        ("test", 1, None, 81),
        ("test", 2, "BOR", None),
        ("test", 3, "BOR", None),
        ("test", 4, "CEE", 84),
        ("train", 1, "ANA", 90000),
    ]


@pytest.mark.parametrize(
    ("labels", "options", "message"),
    [
        ("1\n2\n3", {}, "4 test rows"),
        ("1\n2\nslow\n4", {}, "slow"),
        ("1\n2\n3\n4", {"last_record": "Bel"}, "b.csv"),
    ],
)
def test_read_exports_rejects_files_that_could_misalign_labels(
    read_plain_files, labels, options, message
):
    with pytest.raises(Exception, match=message):
        read_plain_files(labels, **options)


def test_with_averages_uses_defaults_without_lookup_table(spark):
    laps_df = create_df(spark, [("ANA", "Team")], "driver string, constructor string")
    assert collect_sorted_rows(with_averages(laps_df, None)) == [
        ("ANA", "Team", 12.5, 8.2)
    ]
