"""Language detection using token weights learned from labelled posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.text import clean_text, word_tokens
from pacelake.operators.joins import broadcast_if_small, lookup
from pacelake.workspace import materialize, write_and_read_back

PROFILE_SCHEMA = "language string, token string, occurrences bigint, weight bigint"
UNKNOWN_LANGUAGE = "unknown"
# Weights are integer parts per million, so their sums don't depend on summation order.
WEIGHT_SCALE = 1_000_000


def build_profile(archive: DataFrame, path: str | None = None) -> DataFrame:
    """Compute and write each token's relative frequency per language, and return the stored table."""
    labelled = archive.filter(F.col("language_label").isNotNull())
    tokens = labelled.select(
        F.col("language_label").alias("language"),
        F.explode(word_tokens(clean_text("post_text"))).alias("token"),
    )
    counts = materialize(
        tokens.groupBy("language", "token").agg(F.count("*").alias("occurrences"))
    )
    totals = counts.groupBy("language").agg(F.sum("occurrences").alias("total"))
    weight = F.call_function(
        "div", F.col("occurrences").cast("decimal(20,0)") * WEIGHT_SCALE, F.col("total")
    )
    return write_and_read_back(
        lookup(counts, totals, ["language"]).select(
            *counts.columns, weight.alias("weight")
        ),
        path,
    )


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)


def detect_language(posts: DataFrame, profile: DataFrame, key: str) -> DataFrame:
    """Return the top ``language`` and its ``score`` per ``key``, summing token weights over ``cleaned_text``.

    Ties are broken alphabetically. Posts with no known tokens are labelled ``unknown``.
    """
    tokens = posts.select(
        key, F.explode_outer(word_tokens("cleaned_text")).alias("token")
    )
    # Most tokens in a large profile are so rare that their weight is zero, which Spark's size estimate doesn't reflect.
    token_weights = profile.filter(F.col("weight") > 0).drop("occurrences")
    weighted_tokens = lookup(tokens, broadcast_if_small(token_weights), ["token"])
    scores = weighted_tokens.groupBy(key, "language").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).alias("score")
    )
    top_language = F.min_by("language", F.struct(-F.col("score"), "language"))
    return scores.groupBy(key).agg(
        F.coalesce(top_language, F.lit(UNKNOWN_LANGUAGE)).alias("language"),
        F.max("score").alias("score"),
    )


def with_language(posts: DataFrame, profile: DataFrame, key: str) -> DataFrame:
    """Add the detected ``language`` to each post. ``key`` must be unique, and ``posts`` is scanned twice."""
    return posts.join(detect_language(posts, profile, key).drop("score"), key)
