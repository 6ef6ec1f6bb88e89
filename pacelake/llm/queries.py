"""Predefined queries over a directory of corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.llm.corpus import read_table
from pacelake.llm.line_templates import drop_template_lines
from pacelake.llm.mixing import BALANCED, mix_to_targets, topic_by_phrases
from pacelake.llm.near_duplicates import find_near_duplicate_groups
from pacelake.llm.neighbours import build_index, find_nearest_neighbours
from pacelake.llm.packing import pack_documents
from pacelake.llm.quality import evaluate_quality
from pacelake.llm.repeats import remove_duplicate_substrings
from pacelake.llm.tokens import load_word_vocabulary
from pacelake.llm.toxicity import THRESHOLD, score_toxicity
from pacelake.llm.toxicity_training import fit_toxicity
from pacelake.llm.urls import (
    ALLOW,
    BLOCK,
    PolicyRule,
    classify_urls,
    create_policy_rules_df,
    mine_rules,
)

URL_POLICY = (
    PolicyRule("org", "/", ALLOW),
    PolicyRule("example.org", "/es/", BLOCK),
    PolicyRule("example.org", "/en/1", BLOCK),
    PolicyRule("com", "/fr/", ALLOW),
    PolicyRule("com", "/de/", BLOCK),
)


def boilerplate_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template appears in at least ten documents."""
    return drop_template_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with at least 85% similarity on three-word shingles and keep the first of each group."""
    docs_df = read_table(spark, sf_dir, "documents")
    return find_near_duplicate_groups(docs_df, shingle_words=3, threshold=0.85).drop(
        "version"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity and flag its toxic spans. A quarter of the documents are held out from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs_df = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(
        docs_df, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "expected_toxic",
        "spans",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of every fiftieth one."""
    vectors_df = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every document against quality rules with cutoffs calibrated on the labels for its language."""
    results_df = evaluate_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return results_df.drop("stratum", "n_lines")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and hash each document's remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences, heuristically minimising the number of sequences."""
    return pack_documents(
        read_table(spark, sf_dir, "documents"), load_word_vocabulary(), capacity=4096
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page. Pages matched by the policy serve as labels for mining rules that classify the rest."""
    pages_df = read_table(spark, sf_dir, "pages").select("page_id", "url")
    policy_df = create_policy_rules_df(spark, URL_POLICY)
    labelled_df = classify_urls(pages_df, policy_df).filter(F.col("rule").isNotNull())
    return classify_urls(pages_df, policy_df, mine_rules(labelled_df)).drop("url")


def balanced_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, balanced across sources, languages and topics."""
    docs_df = read_table(spark, sf_dir, "documents").withColumn(
        "topic", topic_by_phrases()
    )
    sampled_df = mix_to_targets(docs_df, BALANCED, token_share=0.5)
    return sampled_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability"
    )
