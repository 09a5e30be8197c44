"""Base classes and shared helpers for streaming jobs.

Each job stores its checkpoint and tables under one base path. Spark may replay a micro-batch
after a restart, so every job's writes are idempotent.
"""

from abc import ABC, abstractmethod

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.session import default_settings
from termheft.sources.filesystem import SharedPath
from termheft.sources.scratch import materialize, scratch_block
from termheft.sources.tables import create_table_writer

# State grows with the corpus, so use RocksDB to keep it on executor disks instead of the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming transformation whose micro-batches are written through `foreachBatch`."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    ):
        self.spark = spark
        self.base = base_path
        self.tokenizer = tokenizer

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the job or resume from its checkpoint. `trigger` is passed to the stream writer.

        Each micro-batch is materialized to a scratch table and read back in the job's own session,
        where adaptive query execution is available.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_block(self.spark):
                self.store(materialize(batch_df, "batch", self.spark), str(batch_id))

        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.base}/checkpoint")
            .foreachBatch(process_batch)
        )
        with default_settings(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()


class AppendJob(StreamJob):
    """A job that appends to the `rows` table, with one partition per micro-batch."""

    schema: str

    def appended(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to append for one micro-batch of the transformed stream."""
        return batch_df

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        partition_path = f"{self.base}/rows/batch={batch_id}"
        create_table_writer(self.appended(batch_df)).mode("overwrite").parquet(
            partition_path
        )

    def result(self) -> DataFrame:
        table_path = f"{self.base}/rows"
        paths = [table_path] if SharedPath(self.spark, table_path).exists() else []
        return self.spark.read.schema(self.schema).parquet(*paths).drop("batch")


def deduplicate_documents(documents_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate an at-least-once stream by `doc_id`, however late the duplicates arrive.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the
    shuffle. Otherwise, a repeatedly redelivered document would cause skew in a single task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch["doc_id"]), batch["doc_id"]))

    documents_df = documents_df.select("doc_id", *columns)
    return documents_df.mapInArrow(
        deduplicate_batches, documents_df.schema
    ).dropDuplicates(["doc_id"])
