"""Reports on fan posts: hashtags, frequent terms, driver mentions and activity around races."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.text import distinct_tags, word_tokens
from pacelake.functions.times import time_or_null, utc_day, utc_monday
from pacelake.operators.joins import lookup
from pacelake.operators.ordered import with_preceding_sum
from pacelake.plans.posts.archive import filter_dated_posts
from pacelake.plans.posts.sentiment import SENTIMENTS
from pacelake.plans.timing.laps import deduplicate_drivers, get_race_sessions
from pacelake.workspace import materialize, write_and_read_back

TOP_HASHTAGS = 10
# 2^14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are nearly exact.
AUTHOR_HLL_PRECISION = 14
MIN_TERM_SHARE = 0.0045
RACE_START_WINDOW = timedelta(hours=2)


def _parse_archive_hashtags() -> Column:
    return distinct_tags(F.split("hashtags", ","))


def _sentiment_counts() -> list[Column]:
    label_counts = [
        F.count_if(F.col("sentiment") == label).alias(label)
        for label in ("positive", "negative")
    ]
    return [F.count("sentiment").alias("posts"), *label_counts]


def get_daily_top_hashtags(archive: DataFrame, top_n: int = TOP_HASHTAGS) -> DataFrame:
    """Return the most used hashtags per UTC day, with exact post and author counts."""
    rank_window = Window.partitionBy("post_day").orderBy(F.desc("posts"), "hashtag")
    return (
        filter_dated_posts(archive)
        .select(
            utc_day("posted_at").alias("post_day"),
            F.explode(_parse_archive_hashtags()).alias("hashtag"),
            "user_name",
        )
        .groupBy("post_day", "hashtag")
        .agg(
            F.count("*").alias("posts"), F.count_distinct("user_name").alias("authors")
        )
        .withColumn("day_rank", F.row_number().over(rank_window))
        .filter(F.col("day_rank") <= top_n)
    )


def compute_hashtag_reach(archive: DataFrame, live_posts: DataFrame) -> DataFrame:
    """Count exact ``posts`` and approximate distinct ``authors`` per hashtag across archived and live posts."""
    post_hashtags = archive.select(
        "user_name", F.explode(_parse_archive_hashtags()).alias("hashtag")
    ).unionByName(
        live_posts.select(
            "user_name", F.explode(distinct_tags("hashtags")).alias("hashtag")
        )
    )
    # The sketch ignores nulls, but xxhash64 maps a null name to a non-null hash that would be counted.
    author_hash = F.when(F.col("user_name").isNotNull(), F.xxhash64("user_name"))
    return post_hashtags.groupBy("hashtag").agg(
        F.count("*").alias("posts"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(author_hash, AUTHOR_HLL_PRECISION)
        ).alias("authors"),
    )


def find_frequent_terms(
    labelled_posts: DataFrame, min_share: float = MIN_TERM_SHARE
) -> DataFrame:
    """Return the terms that account for at least ``min_share`` of all tokens for each sentiment.

    Map-side partial aggregation shuffles per-term counts rather than every token. This is cheaper
    than a sketch and gives exact counts.
    """
    tokens = labelled_posts.filter(F.col("sentiment").isin(*SENTIMENTS)).select(
        "sentiment", F.explode(word_tokens("cleaned_text")).alias("token")
    )
    term_counts = materialize(
        tokens.groupBy("sentiment", "token").agg(F.count("*").alias("occurrences"))
    )
    sentiment_totals = term_counts.groupBy("sentiment").agg(
        F.sum("occurrences").alias("total_tokens")
    )
    counts_with_totals = term_counts.join(F.broadcast(sentiment_totals), "sentiment")
    return counts_with_totals.filter(
        F.col("occurrences") >= min_share * F.col("total_tokens")
    )


def count_driver_mentions(labelled_posts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Count posts containing a driver's last name as a token, with their sentiment, per driver and UTC week."""
    names = deduplicate_drivers(drivers).select(
        "driver_number", "last_name", F.lower("last_name").alias("token")
    )
    tokens = filter_dated_posts(labelled_posts).select(
        utc_monday("posted_at").alias("week_start"),
        "sentiment",
        F.explode(F.array_distinct(word_tokens("cleaned_text"))).alias("token"),
    )
    return (
        lookup(tokens, names, ["token"], "inner")
        .groupBy("driver_number", "week_start", "last_name")
        .agg(*_sentiment_counts())
        .withColumn(
            "net_sentiment", (F.col("positive") - F.col("negative")) / F.col("posts")
        )
    )


def get_races_with_hashtags(
    sessions: DataFrame, meetings: DataFrame, season: int
) -> DataFrame:
    """Return the season's races with ``starts_at`` and ``race_tag`` (the circuit name's letters plus ``gp``)."""
    race_tag = F.concat(
        F.regexp_replace(F.lower("circuit_short_name"), r"\P{L}", ""), F.lit("gp")
    )
    tags = meetings.select("meeting_key", race_tag.alias("race_tag")).distinct()
    races = lookup(
        get_race_sessions(sessions).filter(F.col("season") == season),
        tags,
        ["meeting_key"],
        "inner",
    )
    return races.select(
        "session_key", time_or_null(F.col("date_start")).alias("starts_at"), "race_tag"
    ).dropna()


def count_posts_around_race_starts(
    labelled_posts: DataFrame, races: DataFrame, span: timedelta = RACE_START_WINDOW
) -> DataFrame:
    """Count posts with each race's hashtag in ``[start - span, start)`` and ``[start, start + span)``.

    Many races can share a hashtag and start time, so joining posts to races could fan out. Instead,
    compute a cumulative count per hashtag and take its differences at each race's three window boundaries.
    """
    races = write_and_read_back(races)
    boundary_us = F.unix_micros("starts_at") + F.col("edge") * F.lit(
        span // timedelta(microseconds=1)
    ).cast("bigint")
    boundaries = races.withColumn("edge", F.explode(F.lit([-1, 0, 1]))).withColumn(
        "moment", boundary_us
    )

    post_hashtags = filter_dated_posts(labelled_posts).select(
        F.explode(_parse_archive_hashtags()).alias("race_tag"),
        F.unix_micros("posted_at").alias("moment"),
        "sentiment",
    )
    timeline = (
        lookup(
            post_hashtags,
            races.select("race_tag").distinct(),
            ["race_tag"],
            "left_semi",
        )
        .unionByName(boundaries.select("race_tag", "moment"), allowMissingColumns=True)
        .groupBy("race_tag", "moment")
        .agg(*_sentiment_counts())
    )
    cumulative_columns = {
        f"{metric}_so_far": F.col(metric)
        for metric in ("posts", "positive", "negative")
    }
    timeline = with_preceding_sum(
        timeline, ["race_tag"], ["moment"], **cumulative_columns
    )

    def count_before(metric: str, boundary: int) -> Column:
        return F.max(F.when(F.col("edge") == boundary, F.col(f"{metric}_so_far")))

    def count_between(metric: str, start_boundary: int, end_boundary: int) -> Column:
        return count_before(metric, end_boundary) - count_before(metric, start_boundary)

    return (
        lookup(boundaries, timeline, ["race_tag", "moment"], "inner")
        .groupBy(*races.columns)
        .agg(
            count_between("posts", -1, 0).alias("posts_before"),
            *[
                count_between(metric, 0, 1).alias(f"{metric}_during")
                for metric in ("posts", "positive", "negative")
            ],
        )
    )
