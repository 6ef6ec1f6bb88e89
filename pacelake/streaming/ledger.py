"""Audit ledger for the post stream: reconciles per-batch row counts with the rows actually stored."""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.plans.posts.post_messages import parse_post_messages
from pacelake.schemas import MESSAGES
from pacelake.sinks.files import batch_folder, read_batches, write_parquet_and_count
from pacelake.sources.logs import MessageLog
from pacelake.streaming.runner import run_batches
from pacelake.workspace import cached

# Maps each output directory to the well_formed value of the messages routed to it.
OUTCOMES = {"stored": True, "quarantined": False}

_LEDGER_SCHEMA = "stored bigint, quarantined bigint"


@dataclass(frozen=True)
class PostLedger:
    """Routes post messages to ``stored`` or ``quarantined`` and writes one ``ledger`` row of counts per batch."""

    spark: SparkSession
    root: str

    def run(self, source: MessageLog, trigger_interval: str | None = None) -> None:
        run_batches(
            self.spark, source, MESSAGES, self._record, self.root, trigger_interval
        )

    def rehearse_recovery(self, source: MessageLog) -> None:
        """Simulate a failure between a batch's write and its checkpoint commit, then restart and run to completion.

        If the counts from :meth:`reconcile` match afterwards, replays are idempotent on the storage under ``root``.
        """
        written_batch_ids = []

        def record_and_fail(batch_df: DataFrame, batch_id: int) -> None:
            self._record(batch_df, batch_id)
            written_batch_ids.append(batch_id)
            raise InterruptedError(f"Stopping on purpose after batch {batch_id}")

        try:
            run_batches(self.spark, source, MESSAGES, record_and_fail, self.root)
        except StreamingQueryException:
            if not written_batch_ids:
                raise
        self.run(source)

    def entries(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/ledger", _LEDGER_SCHEMA)

    def reconcile(self) -> DataFrame:
        """Return the ledger total, the actual row count and the offset range for each outcome."""
        combined = (
            self.entries()
            .unpivot([], list(OUTCOMES), "outcome", "booked")
            .filter(F.col("booked") > 0)
        )
        for outcome in OUTCOMES:
            actual_rows = read_batches(self.spark, f"{self.root}/{outcome}", MESSAGES)
            actual_rows = actual_rows.select(
                F.lit(outcome).alias("outcome"), F.lit(0).alias("booked"), "msg_offset"
            )
            combined = combined.unionByName(actual_rows, allowMissingColumns=True)
        return combined.groupBy("outcome").agg(
            F.sum("booked").alias("ledger_messages"),
            F.count("msg_offset").alias("found_messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        count_columns = []
        with cached(
            parse_post_messages(batch_df).select(*batch_df.columns, "well_formed")
        ) as parsed:
            for outcome, well_formed in OUTCOMES.items():
                messages = parsed.filter(F.col("well_formed") == well_formed).drop(
                    "well_formed"
                )
                row_count = write_parquet_and_count(
                    messages, batch_folder(f"{self.root}/{outcome}", batch_id)
                )
                count_columns.append(F.lit(row_count).cast("bigint").alias(outcome))
        entry = self.spark.range(1, numPartitions=1).select(*count_columns)
        entry.write.mode("overwrite").parquet(
            batch_folder(f"{self.root}/ledger", batch_id)
        )
