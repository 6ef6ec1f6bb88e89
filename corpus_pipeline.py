"""Corpus pipeline: toxicity filtering, boilerplate removal, deduplication, data mixing and sequence packing.

Each stage takes the Spark session, the previous stage's output and the directory of corpus tables.
Its output is written to Parquet before the next stage starts, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.llm.corpus import DOCUMENTS_SCHEMA, WORD_PATTERN, read_table
from pacelake.llm.line_templates import drop_template_lines
from pacelake.llm.mixing import BALANCED, mix_to_targets, topic_by_phrases
from pacelake.llm.near_duplicates import drop_near_duplicates
from pacelake.llm.packing import pack_documents
from pacelake.llm.tokens import load_word_vocabulary
from pacelake.llm.toxicity import drop_toxic
from pacelake.llm.toxicity_training import fit_toxicity
from pacelake.schemas import conform_to_schema
from pacelake.workspace import new_run_folder, scratch_tables, write_and_read_back


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled corpus.

    Null or empty texts, duplicate rows and rows with a null id are kept. If there are no labels, nothing is dropped.
    """
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(conform_to_schema(docs, DOCUMENTS_SCHEMA), model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines from all but the first document containing them, and recompute ``n_chars``.

    Documents left with no words are dropped. Input documents with no words or a null id are kept.
    """
    cleaned_df = drop_template_lines(
        conform_to_schema(docs, DOCUMENTS_SCHEMA), keep_first=True
    )
    filtered_df = cleaned_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return conform_to_schema(
        filtered_df.withColumn("n_chars", F.length("text")), DOCUMENTS_SCHEMA
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id per cluster.

    Documents with no words never match and are kept. Duplicate ids are reduced to one row, and null ids are dropped.
    """
    return drop_near_duplicates(
        conform_to_schema(docs, DOCUMENTS_SCHEMA), shingle_words=5, threshold=0.8
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, balancing sources, languages and topics.

    A null source or language forms its own group. Duplicate rows are either all sampled or all dropped.
    """
    with_topics_df = conform_to_schema(docs, DOCUMENTS_SCHEMA).withColumn(
        "topic", topic_by_phrases()
    )
    return conform_to_schema(
        mix_to_targets(with_topics_df, BALANCED, token_share=0.5), DOCUMENTS_SCHEMA
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences. A null or empty text counts as one token."""
    return pack_documents(docs, load_word_vocabulary(), capacity=4096)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage ignores extra columns and returns no rows for empty input."""
    run_dir = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_tables(spark):
            docs = write_and_read_back(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
