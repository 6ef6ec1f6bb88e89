"""Readers for delimited and JSON files."""

import csv
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacelake.operators.ordered import with_row_number
from pacelake.storage import read_first_lines

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TSV_DIALECT = {**CSV_DIALECT, "sep": "\t"}
# Read headers directly for up to this many files. More would leave the cluster idle, so use a distributed scan.
MAX_OPENED_FILES = 1_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    optional: Collection[str] = (),
    strict: bool = True,
) -> DataFrame:
    """Read multiline CSV files with headers, adding the source ``file`` and the position within it (``place``).

    Each file's header determines its line ending (LF or CRLF) and which ``optional`` columns are present;
    missing ones are null. A header that doesn't match the schema fails the read. So does a malformed
    record, unless ``strict`` is False, in which case its raw text is kept in ``unreadable_record``.
    Multiline CSV is not splittable, so large inputs should be spread across many files.
    """
    options = {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "mode": "FAILFAST",
    }
    if not strict:
        options |= {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "unreadable_record",
        }
        schema += ", unreadable_record string"
    full_schema = StructType.fromDDL(schema)
    files_by_header = _group_files_by_header(spark, path) or {"": []}

    def read_file_group(header: str, files: list[str]) -> DataFrame:
        missing_cols = set(optional).difference(*csv.reader(header.splitlines()))
        file_schema = StructType(
            [field for field in full_schema if field.name not in missing_cols]
        )
        dialect = CSV_DIALECT | {"lineSep": "\r\n" if header.endswith("\r") else "\n"}
        df = spark.read.options(**dialect, **options).csv(path, file_schema)
        if len(files_by_header) > 1:
            df = df.filter(F.col("_metadata.file_path").isin(files))
        lineage_cols = {
            "file": F.col("_metadata.file_path"),
            "place": F.monotonically_increasing_id(),
        }
        return df.withColumns(
            lineage_cols
            | {
                name: F.lit(None).cast(full_schema[name].dataType)
                for name in missing_cols
            }
        )

    return reduce(
        DataFrame.unionByName,
        [read_file_group(*group) for group in sorted(files_by_header.items())],
    )


def with_record_number(df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number ordered by ``file`` and ``place``, then drop those two columns."""
    return with_row_number(df, [], ["file", "place"], name).drop("file", "place")


def read_csv_column(spark: SparkSession, path: str, name: str, kind: str) -> DataFrame:
    """Read CSV files with a single numeric column, adding ``file`` and ``place``.

    Empty lines, which Spark's CSV reader would skip, become nulls. An unexpected header or a value that
    can't be cast to ``kind`` fails the read.
    """
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    )
    field = F.regexp_replace("value", r'\A\uFEFF?("?)(.*)\1\z', "$2")
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), position.alias("place"), "value"
    )
    parse_error = F.raise_error(
        F.format_string(
            f"'%s' in %s is neither the header {name} nor a value", "value", "file"
        )
    )
    value = F.when(field != "", F.coalesce(field.try_cast(kind), parse_error))
    return lines.filter(field != name).select("file", "place", value.alias(name))


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the files under ``path`` by header line, including any trailing CR."""
    text = spark.read.text(path, lineSep="\n")
    uris = text.inputFiles()
    if len(uris) > MAX_OPENED_FILES:
        return _scan_for_headers(text)
    files_by_header: dict[str, list[str]] = {}
    for file, header in read_first_lines(spark, uris).items():
        files_by_header.setdefault(header, []).append(file)
    return files_by_header


def _scan_for_headers(text: DataFrame) -> dict[str, list[str]]:
    first_blocks = text.filter(F.col("_metadata.file_block_start") == 0)
    lines = first_blocks.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    headers = lines.groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    return dict(headers.groupBy("header").agg(F.collect_list("file_path")).collect())


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless TSV files, keeping malformed lines in ``unreadable_line``."""
    return spark.read.options(**TSV_DIALECT).csv(
        path,
        schema=f"{schema}, unreadable_line string",
        columnNameOfCorruptRecord="unreadable_line",
    )


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON array file, which may span multiple lines, as one row per object."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
