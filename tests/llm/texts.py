"""Synthetic text data and helpers for the corpus operator tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba ke li mo nu ra se ti vo wu dra fle gri pho stu é ñ ß".split()


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_columns or ["doc_id"]])
        .to_pylist()
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|InPandas|InArrow",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
