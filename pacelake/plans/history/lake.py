"""Data lake storage for session files and typed laps, partitioned by ``season=/gp=/session=``.

Each session is a single file with a fixed name, written directly by a Spark task. Overwriting
sessions therefore requires no per-session work on the Spark driver.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake import storage
from pacelake.operators.parallel import repartition_across_cores, run_concurrently
from pacelake.operators.quality import split_rejects
from pacelake.plans.history.session_files import (
    KEY_PARTS,
    get_valid_files,
    explode_file_lines,
    rejection_reason,
    parse_lines,
    with_key_parts,
)
from pacelake.schemas import column_names
from pacelake.sinks.files import batch_folder, write_quarantine
from pacelake.sinks.keyed_table import KeyedTable
from pacelake.sinks.objects import get_objects, put_objects

LAP_SCHEMA = """line_no int, driver string, lap_number double, lap_time_seconds double, track_status string,
    lap_position double, compound string, tyre_life double, fresh_tyre boolean"""

_PARTITION_SCHEMA = "season string, gp string, session string"
_TEXT_FILE = "session.csv"
_TYPED_FILE = "laps.parquet"
_FILE_END = "\r\n"
# File systems limit names to 255 bytes, and escaping can triple a name's length.
_MAX_PLAIN_NAME_BYTES = 80
# Printable characters that Spark escapes in partition folder names. "%" comes first to avoid double escaping.
_ESCAPED_CHARS = "%\"#'*/:=?[\\]^{"


def safe_partition_value(key_part: Column) -> Column:
    """Return the key part unchanged, or its SHA-256 digest if it is unsafe as a folder name.

    Key parts never contain ``_``, so a prefixed digest cannot collide with one.
    """
    is_safe = (F.octet_length(key_part) <= _MAX_PLAIN_NAME_BYTES) & ~key_part.rlike(
        r"\p{Cntrl}"
    )
    return F.when(is_safe, key_part).otherwise(
        F.concat(F.lit("sha256_"), F.sha2(key_part, 256))
    )


def with_partition_columns(files_df: DataFrame) -> DataFrame:
    """Add the ``season``, ``gp`` and ``session`` partition columns derived from ``msg_key``."""
    return with_key_parts(files_df).withColumns(
        {name: safe_partition_value(F.col(name)) for name in KEY_PARTS}
    )


def _session_path(file_name: str) -> Column:
    """Build the relative file path for ``msg_key``, using Spark's partition naming and escaping."""

    def format_partition_folder(partition_name: Column, key_part: Column) -> Column:
        partition_value = safe_partition_value(key_part)
        for character in _ESCAPED_CHARS:
            partition_value = F.replace(
                partition_value, F.lit(character), F.lit(f"%{ord(character):02X}")
            )
        return F.concat_ws("=", partition_name, partition_value)

    return F.concat_ws(
        "/",
        F.zip_with(
            F.lit(list(KEY_PARTS)), F.split("msg_key", "_"), format_partition_folder
        ),
        F.lit(file_name),
    )


def write_session_files(files_df: DataFrame, folder: str) -> int:
    """Write each session's CSV file byte for byte and return the file count. Expects one version per file."""
    return put_objects(files_df.withColumn("name", _session_path(_TEXT_FILE)), folder)


def write_season_files(files_df: DataFrame, folder: str) -> None:
    """Compact session files, each preceded by a blank line, into a few large text files per season.

    Sessions cannot be overwritten individually in this layout, but scans list and open far fewer files.
    """
    text = F.concat(F.lit(_FILE_END), "content")
    with_partition_columns(files_df).select("season", text).write.partitionBy(
        "season"
    ).text(folder, lineSep=_FILE_END)


def read_session_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all text files under a folder into a ``line`` column, regardless of layout."""
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    line = F.col("value")
    return lines_df.select(
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line")
    )


def write_lap_table(files_df: DataFrame, folder: str) -> None:
    """Parse files into the typed lap table, overwriting their sessions. Expects one version per file."""

    def serialise_to_parquet(lines_table: pa.Table) -> pa.Table:
        buffer = pa.BufferOutputStream()
        pq.write_table(
            lines_table.filter(lines_table["lap_time_seconds"].is_valid()).drop_columns(
                "name"
            ),
            buffer,
        )
        return pa.table(
            {
                "name": lines_table["name"][:1],
                "content": [buffer.getvalue().to_pybytes()],
            }
        )

    # Repartition by name before exploding to avoid shuffling lines. A file without laps clears its session.
    named_files_df = files_df.select(
        "msg_key", _session_path(_TYPED_FILE).alias("name"), "content"
    )
    spark = files_df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    lines_df = parse_lines(
        explode_file_lines(named_files_df.repartition(num_partitions, "name"))
    )
    put_objects(
        lines_df.groupBy("name").applyInArrow(
            serialise_to_parquet, "name string, content binary"
        ),
        folder,
    )


def read_lap_table(
    spark: SparkSession,
    folder: str,
    season: str | None = None,
    gp: str | None = None,
    session: str | None = None,
) -> DataFrame:
    """Read typed laps for the matching sessions. Partition pruning skips all other files."""
    # Read the season folder directly to avoid listing the others. Only for plain years, as Spark escapes unusual names.
    scan_path = (
        f"{folder}/season={season}"
        if re.fullmatch("[0-9]{4}", season or "")
        else folder
    )
    laps_df = storage.read_if_present(
        spark,
        scan_path,
        f"msg_key string, {LAP_SCHEMA}, {_PARTITION_SCHEMA}",
        basePath=folder,
    )
    for name, filter_value in zip(KEY_PARTS, (season, gp, session)):
        if filter_value is not None:
            laps_df = laps_df.filter(
                F.col(name) == safe_partition_value(F.lit(filter_value))
            )
    return with_key_parts(laps_df).select(*KEY_PARTS, *column_names(LAP_SCHEMA))


def get_offset_index(spark: SparkSession, path: str) -> KeyedTable:
    """Return the index of the highest offset seen per key. It stays small because it stores no content."""
    return KeyedTable(
        spark,
        path,
        "msg_key string, msg_offset bigint",
        keys=["msg_key"],
        newest_by=["msg_offset"],
    )


def upsert_offsets_and_keep_latest(files_df: DataFrame, index: KeyedTable) -> DataFrame:
    """Upsert file offsets into the index and return the files that have not been superseded.

    A file whose offset matches the index is kept, so an interrupted batch is rewritten on retry.
    """
    index.upsert(files_df)
    return files_df.join(
        index.read(near=files_df), ["msg_key", "msg_offset"], "left_semi"
    )


@dataclass(frozen=True)
class SessionLake:
    """Stores the latest CSV file for each session by offset, regardless of arrival order."""

    spark: SparkSession
    root: str

    @property
    def files_folder(self) -> str:
        return f"{self.root}/files"

    @property
    def quarantine_folder(self) -> str:
        return f"{self.root}/quarantine"

    def land(self, messages_df: DataFrame, batch_id: int = 0) -> int:
        """Ingest a batch of messages with distinct offsets and return the number of files written."""
        _, rejected_df = split_rejects(messages_df, rejection_reason())
        _, written_count = run_concurrently(
            self.spark,
            lambda: write_quarantine(
                rejected_df, batch_folder(self.quarantine_folder, batch_id)
            ),
            lambda: write_session_files(
                upsert_offsets_and_keep_latest(
                    get_valid_files(messages_df), self._index
                ),
                self.files_folder,
            ),
        )
        return written_count

    def read(self) -> DataFrame:
        """Return one row per session with its key parts, ``msg_offset`` and unmodified ``content``.

        File paths are derived from the index, which avoids listing folders.
        """
        sessions_df = repartition_across_cores(
            self._index.read(), "msg_key"
        ).withColumn("name", _session_path(_TEXT_FILE))
        files_df = with_key_parts(get_objects(sessions_df, self.files_folder))
        return files_df.select(
            *KEY_PARTS, "msg_offset", F.col("content").cast("string")
        )

    @property
    def _index(self) -> KeyedTable:
        return get_offset_index(self.spark, f"{self.root}/index")
