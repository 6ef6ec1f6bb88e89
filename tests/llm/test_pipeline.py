from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pacelake.llm.corpus import CORPUS_TABLES, DOCUMENTS_SCHEMA, read_table
from pacelake.schemas import column_names
from pacelake.workspace import write_and_read_back
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_toxicity import make_toxic_text
from tests.llm.texts import apply_random_edits, generate_text, collect_records
from tests.support import write_parquet

FOOTER_TEMPLATE = "Page {} of the paddock letter"
CLEAN = range(100)
TOXIC = range(100, 120)
COPIES = range(120, 135)
NEAR_COPY, LONG, NULL, EMPTY, REPEATED = range(135, 140)


def make_corpus_rows():
    texts = {
        doc_id: f"{generate_text(doc_id, 120)}\n{FOOTER_TEMPLATE.format(doc_id)}"
        for doc_id in CLEAN
    }
    texts |= {doc_id: make_toxic_text(doc_id) for doc_id in TOXIC} | dict.fromkeys(
        COPIES, generate_text(120, 50)
    )
    texts |= {
        NEAR_COPY: apply_random_edits(generate_text(7, 120), 1, 1),
        LONG: generate_text(LONG, 9000),
        NULL: None,
        EMPTY: "",
    }
    rows = [
        (doc_id, text, ["en", None][doc_id % 2], ["web", "web", None][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    return (
        rows
        + [(REPEATED, generate_text(REPEATED, 40), "en", "web", 1)] * 2
        + [(None, generate_text(500, 40), "en", "web", 1)]
    )


def write_corpus(data_dir, documents, labels):
    for name, rows in {"documents": documents, "labels": labels}.items():
        write_parquet(data_dir / f"{name}.parquet", rows, CORPUS_TABLES[name])
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return output rows by stage. Each stage's input has extra columns that conflict with internal column names."""
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(115)]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), make_corpus_rows(), labels
    )
    conflicting_columns = dict.fromkeys(
        ["score", "carried", "version", "topic", "n_dropped", "length"], F.lit("extra")
    )
    docs_df = read_table(spark, data_dir, "documents")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = write_and_read_back(
            stage(spark, docs_df.withColumns(conflicting_columns), data_dir)
        )
        rows_by_stage[name] = collect_records(docs_df)
    return rows_by_stage


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_all_stages_except_last_return_documents_schema(outputs):
    assert list(outputs) == [
        "toxicity",
        "line_dedup",
        "near_dedup",
        "mixing",
        "packing",
    ]
    assert all(
        list(rows[0]) == column_names(DOCUMENTS_SCHEMA)
        for rows in list(outputs.values())[:-1]
    )


def test_toxicity_stage_drops_exactly_the_toxic_documents(outputs):
    assert Counter(row[0] for row in make_corpus_rows()) - ids(
        outputs["toxicity"]
    ) == Counter(TOXIC)


def test_line_dedup_keeps_one_copy_of_boilerplate_and_frequent_texts(outputs):
    deduplicated_rows = outputs["line_dedup"]
    assert ids(outputs["toxicity"]) - ids(deduplicated_rows) == Counter(COPIES[1:])
    assert [
        row["doc_id"] for row in deduplicated_rows if "paddock" in (row["text"] or "")
    ] == [0]
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in deduplicated_rows
    )


def test_near_dedup_keeps_one_document_per_group(outputs):
    assert ids(outputs["line_dedup"]) - ids(outputs["near_dedup"]) == Counter(
        [NEAR_COPY, REPEATED, None]
    )


def test_all_sampled_documents_are_packed(outputs):
    assert all(row in outputs["near_dedup"] for row in outputs["mixing"])
    assert 30 < len(outputs["mixing"]) < 90
    assert set(ids(outputs["packing"])) == set(ids(outputs["mixing"]))
    get_sequence_lengths(outputs["packing"], 4096)


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).count() == 0
