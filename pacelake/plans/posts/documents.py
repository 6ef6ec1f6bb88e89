"""Storage for scored post documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.plans.posts.post_messages import POST_DOCUMENTS_SCHEMA
from pacelake.sinks.files import read_batches
from pacelake.sinks.keyed_table import KeyedTable


@dataclass(frozen=True)
class DocumentStore:
    """Document store keyed by ``msg_offset``, where the latest revision overrides the streamed original.

    The stream only appends batches and a replay only upserts revisions, so they can run concurrently
    and neither can corrupt the other's output if interrupted.
    """

    spark: SparkSession
    root: str

    @property
    def batches_folder(self) -> str:
        return f"{self.root}/documents"

    def as_first_scored(self) -> DataFrame:
        return read_batches(
            self.spark, self.batches_folder, POST_DOCUMENTS_SCHEMA
        ).drop("batch_id")

    def read(self) -> DataFrame:
        revised = self._revisions.read().drop("revised_at")
        return (
            self.as_first_scored()
            .join(revised, "msg_offset", "left_anti")
            .unionByName(revised)
        )

    def revise(self, documents: DataFrame) -> None:
        self._revisions.upsert(
            documents.withColumn("revised_at", F.current_timestamp())
        )

    @property
    def _revisions(self) -> KeyedTable:
        schema = f"{POST_DOCUMENTS_SCHEMA}, revised_at timestamp"
        return KeyedTable(
            self.spark,
            f"{self.root}/revisions",
            schema,
            keys=["msg_offset"],
            newest_by=["revised_at"],
        )
