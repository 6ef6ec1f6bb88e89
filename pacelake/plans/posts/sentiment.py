"""Sentiment labelling for cleaned posts, using a lexicon or an external scorer's responses."""

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.text import folded, word_tokens
from pacelake.operators.columns import with_materialized_column
from pacelake.operators.joins import lookup
from pacelake.operators.services import TextService, call_service_with_cache
from pacelake.storage import create_local_df

SENTIMENTS = ("positive", "neutral", "negative")
# Fallback labels for a post too short to score, a failed call, and a response that is not a valid sentiment.
NO_TEXT = "no text"
FAILED = "error"
OFF_LIST = "no model response"
MIN_TEXT_LENGTH = 3
# All scorers truncate posts to this many characters so that they are interchangeable.
MAX_SCORED_LENGTH = 1000

# The built-in lexicon.
POSITIVE_WORDS = ("great", "brilliant", "amazing", "superb", "perfect", "fantastic")
NEGATIVE_WORDS = ("awful", "terrible", "boring", "poor", "dreadful", "slow")

POLARITIES_SCHEMA = "token string, polarity int"
MAX_INLINE_WORDS = 1_000

SENTIMENT_PROMPT = "Is the mood of this motor-racing fan's post positive, neutral or negative? Reply with that one word.\n\n"


def is_too_short() -> Column:
    return F.length("cleaned_text") < MIN_TEXT_LENGTH


def scored_text() -> Column:
    return F.substring("cleaned_text", 1, MAX_SCORED_LENGTH)


def get_built_in_polarities(spark: SparkSession) -> DataFrame:
    rows = [(word, 1) for word in POSITIVE_WORDS] + [
        (word, -1) for word in NEGATIVE_WORDS
    ]
    return create_local_df(spark, rows, POLARITIES_SCHEMA)


class Lexicon:
    """Sentiment scorer that sums a post's token polarities from a table of ``token`` and ``polarity``.

    A lexicon with up to ``max_inline_words`` entries is inlined into the scoring expression to avoid
    a shuffle. A larger one is joined to the posts' tokens.
    """

    def __init__(self, polarities: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self._polarities = polarities.select("token", "polarity").dropna()
        rows = self._polarities.take(max_inline_words + 1)
        self._words = rows if len(rows) <= max_inline_words else None

    @classmethod
    def built_in(cls, spark: SparkSession) -> "Lexicon":
        return cls(get_built_in_polarities(spark))

    def label(self, posts: DataFrame, key: str) -> DataFrame:
        """Add ``score`` and ``sentiment`` to posts with ``cleaned_text`` and a unique ``key``."""
        scored_posts = (
            self._sum_by_join(posts, key)
            if self._words is None
            else self._sum_inline(posts)
        )
        score = F.when(~is_too_short(), F.col("score").cast("int"))
        sentiment = (
            F.when(score > 0, "positive")
            .when(score < 0, "negative")
            .when(score == 0, "neutral")
        )
        return scored_posts.withColumns(
            {"score": score, "sentiment": sentiment.otherwise(NO_TEXT)}
        )

    def _sum_inline(self, posts: DataFrame) -> DataFrame:
        polarity_by_token = Counter()
        for token, polarity in self._words:
            polarity_by_token[token] += polarity
        tokens_by_polarity = defaultdict(list)
        for token, polarity in polarity_by_token.items():
            tokens_by_polarity[polarity].append(token)

        def add_polarity(score: Column, token: Column) -> Column:
            matches = [
                F.when(token.isin(tokens), polarity)
                for polarity, tokens in tokens_by_polarity.items()
            ]
            return score + F.coalesce(*matches, F.lit(0))

        return with_materialized_column(
            posts,
            "score",
            F.aggregate(word_tokens(scored_text()), F.lit(0), add_polarity),
        )

    def _sum_by_join(self, posts: DataFrame, key: str) -> DataFrame:
        tokens = posts.select(key, F.explode(word_tokens(scored_text())).alias("token"))
        scores = (
            lookup(tokens, self._polarities, ["token"], "inner")
            .groupBy(key)
            .agg(F.sum("polarity").alias("score"))
        )
        return posts.join(scores, key, "left").fillna({"score": 0})


def with_sentiment_from_responses(
    posts: DataFrame, responses: DataFrame, key: str
) -> DataFrame:
    """Join a scorer's free-text ``answer`` on ``key`` and map it to a ``sentiment`` label."""
    unique_responses = responses.groupBy(key).agg(F.min("answer").alias("answer"))
    sentiment = (
        F.when(is_too_short(), NO_TEXT)
        .when(F.col("answer").isNull(), FAILED)
        .when(folded("answer").isin(*SENTIMENTS), folded("answer"))
        .otherwise(OFF_LIST)
    )
    return lookup(posts, unique_responses, [key]).withColumn("sentiment", sentiment)


def with_hosted_sentiment(
    posts: DataFrame, model: TextService, answers_folder: str
) -> DataFrame:
    """Send each distinct post text to a hosted language model, and add its ``answer`` and the ``sentiment``."""
    prompts = posts.withColumn(
        "text",
        F.when(~is_too_short(), F.concat(F.lit(SENTIMENT_PROMPT), scored_text())),
    )
    return with_sentiment_from_responses(
        prompts, call_service_with_cache(prompts, model, answers_folder), "text"
    ).drop("text")
