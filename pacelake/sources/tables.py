"""Read raw tables stored in a directory as ``NAME.parquet``."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from pacelake.operators.parallel import repartition_across_cores
from pacelake.schemas import RAW_TABLES
from pacelake.sources.logs import FileLog


class Tables(Mapping[str, DataFrame]):
    """Maps raw table names to DataFrames. Multi-table jobs accept any mapping, so a catalog can be used instead."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema(RAW_TABLES[name]).parquet(self._path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)

    def for_parsing(self, name: str) -> DataFrame:
        """Read a table of raw text, repartitioned so that parsing uses all cores even with few input files."""
        df = self[name]
        return repartition_across_cores(df, df.columns[0])

    def log(self, name: str) -> FileLog:
        """Return a message table as a log that streams from the earliest offset."""
        return FileLog(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"
