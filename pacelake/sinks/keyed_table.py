"""Upserts into Parquet, for clusters that have no table format with ``MERGE``."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake import storage
from pacelake.operators.dedup import last_wins
from pacelake.schemas import conform_to_schema
from pacelake.sinks.files import write_parquet_and_count
from pacelake.workspace import cached

MIN_ROWS_PER_FILE = 50_000
MAX_ROWS_PER_FILE = 2_000_000
# File skipping uses an IN list for up to this many values, and a min/max range beyond that.
MAX_IN_LIST_VALUES = 256


@dataclass(frozen=True)
class _Version:
    """Manifest of a table snapshot. ``runs`` holds the directory ID and row count of each run, oldest first.

    The last ``waiting`` runs are pending compaction and are not yet range-partitioned by key.
    """

    number: int
    schema: str
    keys: list[str]
    newest_by: list[str]
    runs: list[list[int]]
    waiting: int = 0

    @classmethod
    def current(cls, spark: SparkSession, path: str) -> "_Version | None":
        manifests = [
            storage.read_control_file(spark, f"{path}/version-{slot}.json")
            for slot in (0, 1)
        ]
        return max(
            (cls(**manifest) for manifest in manifests if manifest),
            key=lambda version: version.number,
            default=None,
        )

    def make_current(self, spark: SparkSession, path: str) -> None:
        """Commit this version. Commits alternate between two files, so a partial write leaves the previous one current."""
        storage.write_control_file(
            spark, f"{path}/version-{self.number % 2}.json", asdict(self)
        )

    def scan(
        self, spark: SparkSession, path: str, run_slice: slice = slice(None)
    ) -> DataFrame:
        run_paths = [f"{path}/rows/run-{run_id}" for run_id, _ in self.runs[run_slice]]
        if not run_paths:
            return storage.create_local_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*run_paths)


def read_keyed_table(
    spark: SparkSession, path: str, near: DataFrame | None = None
) -> DataFrame:
    """Read the current snapshot of the :class:`KeyedTable` at ``path``.

    If ``near`` is given, its values in the first key column are used for file skipping. The result may
    still include rows with other values.
    """
    version = _Version.current(spark, path)
    if version is None:
        raise FileNotFoundError(f"No keyed table has been written to {path}")
    predicate = (
        F.lit(True) if near is None else _build_pushdown_filter(near, version.keys[0])
    )
    if len(version.runs) < 2 or not version.newest_by:
        return version.scan(spark, path).filter(predicate)

    # As long as the delta runs are small enough to broadcast, only base rows with matching keys are shuffled.
    base, deltas = (
        version.scan(spark, path, run_slice).filter(predicate)
        for run_slice in (slice(1), slice(1, None))
    )
    candidates = _join_on_keys(base, deltas, version.keys, "left_semi").unionByName(
        deltas
    )
    latest = last_wins(candidates, version.keys, version.newest_by)
    return _join_on_keys(base, deltas, version.keys, "left_anti").unionByName(latest)


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. Write cost scales with the incoming rows.

    Each write adds a *run*: Parquet files range-partitioned by key. The first key column should therefore
    group rows that change together, such as the race of a lap. Reads return the latest row per key.
    A write also compacts the most recent runs into its own while they are at most twice its size. A table
    of n rows thus has at most log2(n) + 1 runs, and older data is rewritten only once the changes reach
    half its size. In a series of writes, compaction can be deferred to the last one; see :meth:`upsert`.

    A run is written to an unused directory and then committed, so an interrupted write has no effect.
    On a key conflict, the row with the greater ``newest_by`` value is kept, so writes are idempotent
    and order-independent. Key comparison is null-safe.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table with :func:`read_keyed_table`, or return an empty DataFrame before the first write."""
        try:
            return read_keyed_table(self.spark, self.path, near)
        except FileNotFoundError:
            return storage.create_local_df(self.spark, [], self.schema)

    def upsert(
        self,
        changes: DataFrame,
        *,
        one_per_key: bool = False,
        more_follow: bool = False,
    ) -> None:
        """Insert new keys and replace older rows. Set ``one_per_key`` if keys are already unique, to avoid a sort.

        ``more_follow`` defers compaction: the changes are still committed, but no existing row is read or
        rewritten. The next write without it compacts all pending runs at once.
        """
        df = conform_to_schema(changes, self.schema)
        self._add_run(
            df if one_per_key else last_wins(df, self.keys, self.newest_by), more_follow
        )

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows whose key is not in the table yet. Input rows that share a key must be exact duplicates."""
        incoming = conform_to_schema(df, self.schema).distinct()
        if _Version.current(self.spark, self.path) is None:
            self._add_run(incoming)
            return
        with cached(incoming):
            # Semi-join first so that a small batch can be broadcast, which avoids shuffling the stored rows.
            existing = _join_on_keys(
                self.read(near=incoming), incoming, self.keys, "left_semi"
            )
            self._add_run(_join_on_keys(incoming, existing, self.keys, "left_anti"))

    def _add_run(self, df: DataFrame, more_follow: bool = False) -> None:
        empty_version = _Version(
            -1, self.schema, list(self.keys), list(self.newest_by), []
        )
        version = _Version.current(self.spark, self.path) or empty_version
        if more_follow:
            runs = [*version.runs, self._write_folder(df, version)]
            num_pending = version.waiting + 1
        else:
            with cached(df):
                runs, num_pending = self._write_run(df, df.count(), version), 0
        replace(
            version, number=version.number + 1, runs=runs, waiting=num_pending
        ).make_current(self.spark, self.path)

    def _write_run(
        self, df: DataFrame, num_rows: int, version: _Version
    ) -> list[list[int]]:
        retained_runs = list(version.runs)
        for _ in range(version.waiting):
            num_rows += retained_runs.pop()[1]
        if not num_rows:
            return retained_runs
        while retained_runs and retained_runs[-1][1] <= 2 * num_rows:
            num_rows += retained_runs.pop()[1]
        rows_to_compact = version.scan(
            self.spark, self.path, slice(len(retained_runs), None)
        )
        needs_dedup = retained_runs != version.runs and bool(self.newest_by)

        parallelism = self.spark.sparkContext.defaultParallelism
        num_files = max(
            min(parallelism, math.ceil(num_rows / MIN_ROWS_PER_FILE)),
            math.ceil(num_rows / MAX_ROWS_PER_FILE),
        )
        merged = df.unionByName(rows_to_compact).repartitionByRange(
            num_files, *self.keys
        )
        if needs_dedup:
            merged = last_wins(merged, self.keys, self.newest_by)
        return [
            *retained_runs,
            self._write_folder(merged.sortWithinPartitions(*self.keys), version),
        ]

    def _write_folder(self, df: DataFrame, version: _Version) -> list[int]:
        """Write to an unused run directory and return its ID and row count."""
        run_id = next(
            candidate_id
            for candidate_id in count()
            if candidate_id not in dict(version.runs)
        )
        return [run_id, write_parquet_and_count(df, f"{self.path}/rows/run-{run_id}")]


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_key = F.struct(*keys).alias("_key")
    return (
        left.select("*", join_key)
        .join(right.select(join_key), "_key", how)
        .drop("_key")
    )


def _build_pushdown_filter(df: DataFrame, col_name: str) -> Column:
    """Build a Parquet pushdown predicate that matches at least every value of ``col_name`` in ``df``."""
    column = F.col(col_name)
    is_timestamp = dict(df.dtypes)[col_name] == "timestamp"

    def to_literal(value: object) -> Column:
        return F.timestamp_micros(F.lit(value)) if is_timestamp else F.lit(value)

    # Collect timestamps as epoch microseconds, since Python datetimes use the local time zone and have a narrower range.
    key_values = df.select(
        (F.unix_micros(col_name) if is_timestamp else column).alias(col_name)
    ).dropna()
    literals = [
        to_literal(value)
        for (value,) in key_values.distinct().take(MAX_IN_LIST_VALUES + 1)
    ]
    if len(literals) <= MAX_IN_LIST_VALUES:
        return column.isin(literals) | column.isNull()
    return (
        column.between(
            *map(to_literal, key_values.agg(F.min(col_name), F.max(col_name)).first())
        )
        | column.isNull()
    )
