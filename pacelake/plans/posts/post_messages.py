"""Convert posts between flat columns and the nested JSON message and document schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.json_text import parse_json_object, to_json_with_nulls
from pacelake.functions.text import drop_null_elements
from pacelake.functions.times import time_or_null
from pacelake.operators.columns import with_materialized_column

StructMapping = Mapping[str, Mapping[str, str]]

# Maps the fields of a message's three structs to flat column names.
_MESSAGE_MAPPING: StructMapping = {
    "user": {
        "name": "user_name",
        "location": "user_location",
        "description": "user_description",
        "created": "user_created",
        "followers": "followers",
        "friends": "friends",
        "favourites": "favourites",
        "verified": "verified",
    },
    "tweet": {
        "date": "post_date",
        "text": "post_text",
        "hashtags": "hashtags",
        "source": "post_source",
        "is_retweet": "is_retweet",
    },
    "metadata": {"processed_at": "processed_at"},
}
_MESSAGE_SCHEMA = """
    user: struct<name: string, location: string, description: string, created: string,
        followers: {count}, friends: {count}, favourites: {count}, verified: boolean>,
    tweet: struct<date: string, text: string, hashtags: array<string>, source: string, is_retweet: boolean>,
    metadata: struct<processed_at: string>"""

_DOCUMENT_MAPPING: StructMapping = {
    "user": _MESSAGE_MAPPING["user"],
    "tweet": {
        **_MESSAGE_MAPPING["tweet"],
        "date": "posted_at",
        "sentiment": "sentiment",
    },
    "metadata": {
        "detected_language": "detected_language",
        "processed_at": "processed_at",
    },
}
POST_DOCUMENTS_SCHEMA = """msg_offset bigint,
    user struct<name: string, location: string, description: string, created: timestamp,
        followers: int, friends: int, favourites: int, verified: boolean>,
    tweet struct<date: timestamp, text: string, hashtags: array<string>, source: string, is_retweet: boolean,
        sentiment: string>,
    metadata struct<detected_language: string, processed_at: timestamp>"""


def _nest_columns(mapping: StructMapping) -> list[Column]:
    return [
        F.struct(
            *[F.col(column).alias(field) for field, column in fields.items()]
        ).alias(struct_name)
        for struct_name, fields in mapping.items()
    ]


def _flatten_columns(mapping: StructMapping, prefix: str = "") -> list[Column]:
    return [
        F.col(f"{prefix}{struct_name}.{field}").alias(column)
        for struct_name, fields in mapping.items()
        for field, column in fields.items()
    ]


def serialize_post_message() -> Column:
    """Serialize a post's flat, typed columns to a nested JSON string."""
    return to_json_with_nulls(F.struct(*_nest_columns(_MESSAGE_MAPPING)))


def parse_post_messages(messages: DataFrame, count_type: str = "int") -> DataFrame:
    """Parse ``msg_value`` into flat columns and add ``well_formed``. Missing or wrongly typed fields are null."""
    post = parse_json_object(
        F.col("msg_value"), _MESSAGE_SCHEMA.format(count=count_type)
    )
    return with_materialized_column(messages, "post", post).select(
        *messages.columns,
        F.col("post").isNotNull().alias("well_formed"),
        *_flatten_columns(_MESSAGE_MAPPING, "post."),
    )


def parse_valid_posts(messages: DataFrame) -> DataFrame:
    """Parse post messages, dropping malformed ones."""
    return parse_post_messages(messages).filter("well_formed")


def to_archive_columns(posts: DataFrame) -> DataFrame:
    """Map parsed posts to the archive's 13 columns, for tools that don't support arrays or booleans."""
    return posts.select(
        "msg_offset",
        "user_name",
        "user_location",
        "user_description",
        time_or_null(F.col("user_created")).alias("user_created"),
        *[
            F.col(name).alias(f"user_{name}")
            for name in ("followers", "friends", "favourites")
        ],
        F.col("verified").cast("string").alias("user_verified"),
        time_or_null(F.col("post_date")).alias("post_date"),
        "post_text",
        F.concat_ws(",", "hashtags").alias("hashtags"),
        "post_source",
        F.col("is_retweet").cast("string"),
        time_or_null(F.col("processed_at")).alias("source_processed_at"),
    )


def to_documents(scored_posts: DataFrame) -> DataFrame:
    """Convert parsed posts with ``language`` and ``sentiment`` to nested documents with the current timestamp."""
    typed = scored_posts.withColumns(
        {
            "user_created": time_or_null(F.col("user_created")),
            "posted_at": time_or_null(F.col("post_date")),
            "hashtags": drop_null_elements("hashtags"),
            "detected_language": F.col("language"),
            "processed_at": F.current_timestamp(),
        }
    )
    return typed.select("msg_offset", *_nest_columns(_DOCUMENT_MAPPING))


def flatten_documents(documents: DataFrame) -> DataFrame:
    return documents.select("msg_offset", *_flatten_columns(_DOCUMENT_MAPPING))
