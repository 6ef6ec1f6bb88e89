"""Serving tables for reports, backed by a Parquet directory, a JDBC table or any other Spark data source."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.schemas import conform_to_schema
from pacelake.sinks.files import batch_folder
from pacelake.storage import exists, create_local_df
from pacelake.workspace import write_and_read_back

# Database credentials come from environment variables to avoid exposing them on the command line.
CREDENTIAL_ENV_VARS = {"user": "PACELAKE_DB_USER", "password": "PACELAKE_DB_PASSWORD"}

# By default, Spark's JSON writer truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class ServingTable:
    """A table defined by a data source format and its options. Data source errors propagate to the caller."""

    source_format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def in_folder(cls, path: str) -> "ServingTable":
        return cls("parquet", {"path": path})

    @classmethod
    def in_database(
        cls, url: str, table: str, connections: int = 8, **properties: str
    ) -> "ServingTable":
        """Return a JDBC-backed table. Overwrites truncate it, preserving its key, constraints and grants."""
        options = {
            "url": url,
            "dbtable": table,
            "truncate": "true",
            "numPartitions": str(connections),
        }
        return cls("jdbc", options | properties)

    def replace(self, df: DataFrame, schema: str) -> None:
        self._write(conform_to_schema(df, schema), "overwrite")

    def replace_parts(
        self,
        df: DataFrame,
        schema: str,
        partition_col: str,
        values: Sequence | None = None,
    ) -> None:
        """Overwrite rows whose ``partition_col`` is in ``values``, or all rows if ``values`` is None.

        File-based tables are partitioned by ``partition_col``.
        """
        spark = df.sparkSession
        df = conform_to_schema(df, schema)
        if "path" in self.options:
            overwrite_mode = "static" if values is None else "dynamic"
            self._write(
                df,
                "overwrite",
                partitionBy=partition_col,
                partitionOverwriteMode=overwrite_mode,
            )
        elif values is None:
            self._write(df, "overwrite")
        else:
            retained_rows = self.read(spark, schema).filter(
                ~F.col(partition_col).isin(*values).eqNullSafe(True)
            )
            self._write(write_and_read_back(retained_rows.unionByName(df)), "overwrite")

    def append_batch(self, df: DataFrame, schema: str, batch_id: int) -> None:
        """Append one streaming micro-batch.

        For file-based tables, a replayed batch overwrites its own directory, which prevents duplicates.
        Other sinks receive the batch again and should be configured to upsert by key.
        """
        if "path" in self.options:
            self._write(
                conform_to_schema(df, schema),
                "overwrite",
                path=batch_folder(self.options["path"], batch_id),
            )
        else:
            self._write(conform_to_schema(df, schema), "append")

    def read(
        self, spark: SparkSession, schema: str, missing_ok: bool = False
    ) -> DataFrame:
        if (
            missing_ok
            and "path" in self.options
            and not exists(spark, self.options["path"])
        ):
            return create_local_df(spark, [], schema)
        reader = spark.read.format(self.source_format).options(**self._all_options())
        if self.source_format != "jdbc":
            reader = reader.schema(schema)
        return conform_to_schema(reader.load(), schema)

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        df.write.save(
            format=self.source_format, mode=mode, **self._all_options() | options
        )

    def _all_options(self) -> dict[str, str]:
        return {
            **(_LOSSLESS_JSON_OPTIONS if self.source_format == "json" else {}),
            **self.options,
        }


def open_table(location: str) -> ServingTable:
    """Return the table at ``location``: ``jdbc:URL#TABLE``, ``format=NAME&OPTION=VALUE&...`` or a directory path."""
    if location.startswith("format="):
        options = {
            key: unquote(value)
            for key, _, value in (pair.partition("=") for pair in location.split("&"))
        }
        return ServingTable(options.pop("format"), options)
    if not location.startswith("jdbc:"):
        return ServingTable.in_folder(location)
    url, _, table = location.rpartition("#")
    if not url or not table:
        raise ValueError("A database location needs the table's name after a #")
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return ServingTable.in_database(url, table, **credentials)
