"""Select non-English posts for translation and join the translations back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.operators.joins import lookup
from pacelake.operators.services import TextService, call_service_with_cache
from pacelake.plans.posts.language import with_language
from pacelake.plans.posts.sentiment import is_too_short
from pacelake.workspace import materialize, write_and_read_back

ENGLISH = "en"


def needs_translation() -> Column:
    """Return whether a post is long enough to translate and not known to be English."""
    return (F.col("language") != ENGLISH) & ~is_too_short()


def queue_for_translation(
    posts: DataFrame, profile: DataFrame, pending_path: str
) -> DataFrame:
    """Write the distinct texts that need translation, with the post count for each.

    Texts are deduplicated first, so language detection runs once per text.
    """
    texts = posts.groupBy("cleaned_text").agg(
        F.count("*").alias("posts"), F.min("msg_offset").alias("first_offset")
    )
    pending_texts = with_language(materialize(texts), profile, "first_offset").filter(
        needs_translation()
    )
    return write_and_read_back(
        pending_texts.select("cleaned_text", "language", "posts", "first_offset"),
        pending_path,
    )


def with_english_text(posts: DataFrame, translations: DataFrame) -> DataFrame:
    """Add ``english_text`` and ``route`` (the translation status) to posts with ``language`` and ``cleaned_text``.

    ``translations`` has ``cleaned_text`` and ``translation`` columns and is deduplicated to prevent
    join fan-out. Text without a translation passes through unchanged.
    """
    unique_translations = translations.groupBy("cleaned_text").agg(
        F.min("translation").alias("translation")
    )
    route = (
        F.when(F.col("language") == ENGLISH, "english")
        .when(is_too_short(), "too_short")
        .when(F.col("translation").isNotNull(), "translated")
        .otherwise("pending")
    )
    english_text = F.when(route == "translated", F.col("translation")).otherwise(
        F.col("cleaned_text")
    )
    return lookup(posts, unique_translations, ["cleaned_text"]).select(
        *posts.columns, route.alias("route"), english_text.alias("english_text")
    )


def translate_posts(
    posts: DataFrame, translator: TextService, answers_folder: str
) -> DataFrame:
    """Translate non-English posts with a service. On failure, keep the original text and mark it ``pending``."""
    pending_texts = posts.filter(needs_translation()).select(
        F.col("cleaned_text").alias("text")
    )
    responses = call_service_with_cache(pending_texts, translator, answers_folder)
    return with_english_text(posts, responses.toDF("cleaned_text", "translation"))
