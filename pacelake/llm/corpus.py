"""Table schemas and helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

CORPUS_TABLES = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite join key for results containing text offsets, so they never match a different text with the same id.
TEXT_KEY = ["doc_id", "version"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(CORPUS_TABLES[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def text_version() -> Column:
    """Return a content hash that distinguishes different texts with the same id."""
    return F.hash("text")


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text`` for documents with a non-null id."""
    valid_df = docs_df.filter(F.col("doc_id").isNotNull())
    return valid_df.select(
        F.col("doc_id").cast("bigint"), text_version().alias("version"), "text"
    )


def word_count(text_col: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def get_binary_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``. Values other than 0 and 1 are ignored, and conflicts resolve to 1."""
    binary_df = labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
    binary_df = binary_df.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return binary_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def pack_passthrough_columns(rows: DataFrame) -> Column:
    """Pack all columns into a ``carried`` struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct(rows["*"]).alias("carried")


def unpack_passthrough_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the ``carried`` struct and add the result columns, replacing passthrough columns with the same name."""
    field_names = rows.schema["carried"].dataType.fieldNames()
    columns = {name.lower(): F.col("carried")[name].alias(name) for name in field_names}
    return rows.select(
        *(
            columns | {name: value.alias(name) for name, value in result_cols.items()}
        ).values()
    )
