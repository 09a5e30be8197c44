"""Backfill streaming jobs by replaying historical data as micro-batches in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, unix_micros

from termheft.session import derive_session
from termheft.sizing import estimate_task_count
from termheft.sources.filesystem import SharedPath
from termheft.sources.scratch import new_scratch_path
from termheft.sources.text_files import unpack_files, watch_corpus
from termheft.streaming.runner import StreamJob

DEFAULT_N_BATCHES = 3

# The file stream source tracks its files on the driver. Distributed listing would resend every
# file status to the driver for each directory scan, micro-batch and restart.
DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1)
}


def assign_batch_number(
    df: DataFrame, time_column: str | None, n_batches: int = DEFAULT_N_BATCHES
) -> Column:
    """Assign zero-based batch numbers by equal `time_column` intervals, or by hash if it's None."""
    if time_column is None:
        return pmod(F.hash(*df.columns), lit(n_batches))
    ts_micros = unix_micros(time_column)
    min_ts, max_ts = df.agg(F.min(ts_micros), F.max(ts_micros)).fillna(0).first()
    boundaries = [
        min_ts + (max_ts - min_ts) * batch // n_batches for batch in range(1, n_batches)
    ]
    return sum(((ts_micros > boundary).cast("int") for boundary in boundaries), lit(0))


def replay_table(
    df: DataFrame,
    *jobs: StreamJob,
    time_column: str | None = None,
    n_batches: int = DEFAULT_N_BATCHES,
) -> None:
    """Replay a table through new jobs as a file stream of `n_batches` micro-batches, then stop.

    The table's size is known up front, so the state store gets only the partitions it needs.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "waiting")
    landing_dir = new_scratch_path(spark, "inbox")
    batched_df = df.withColumn("batch", assign_batch_number(df, time_column, n_batches))
    batched_df.write.partitionBy("batch").parquet(staging_dir)
    SharedPath(spark, landing_dir).make_folder()
    stream_session = derive_session(
        spark, {"spark.sql.shuffle.partitions": str(estimate_task_count(df))}
    )
    stream_df = stream_session.readStream.schema(df.schema).parquet(
        landing_dir, recursiveFileLookup=True
    )
    queries = []
    try:
        for job in jobs:
            queries.append(job.start(stream_df))
        for batch_number in range(n_batches):
            batch_path = SharedPath(spark, f"{staging_dir}/batch={batch_number}")
            if batch_path.exists():
                batch_path.move_to(SharedPath(spark, f"{landing_dir}/{batch_number}"))
            # Wait twice: the first wait can return on a listing started before the batch landed.
            for query in queries * 2:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def replay_files(
    files_df: DataFrame, job: StreamJob, n_batches: int = DEFAULT_N_BATCHES
) -> None:
    """Unpack files into watched directories in `modified_at` batches, running `job` after each."""
    spark = files_df.sparkSession
    landing_dir = new_scratch_path(spark, "inbox")
    batch_col = assign_batch_number(files_df, "modified_at", n_batches)
    stream_session = derive_session(spark, DRIVER_LISTING_SETTINGS)
    for batch_number in range(n_batches):
        folders = unpack_files(files_df.filter(batch_col == batch_number), landing_dir)
        job.start(
            watch_corpus(stream_session, folders), availableNow=True
        ).awaitTermination()
