"""Stream files from a landing folder and apply each micro-batch to a store exactly once.

These jobs must accept all late data and retain every URL, so a watermark could never evict their
state. State is kept in the store's tables instead of the executors' state stores. This lets it be
queried and shared with batch jobs, and allows hot keys to be aggregated before the shuffle.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from homesift.plans.maintenance import compact_recent
from homesift.schemas import Schema, to_ddl
from homesift.sources.store import Store
from homesift.sources.stream_progress import (
    resolve_checkpoint_dir,
    get_last_batch_id,
    record_batch,
)


def read_file_stream(
    spark: SparkSession, schema: Schema, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, with at most ``max_files`` per batch."""
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "recursiveFileLookup", "true"
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def create_store_writer(
    stream: DataFrame,
    store_path: str,
    job: str,
    process_batch: Callable[[Store, DataFrame], object],
) -> DataStreamWriter:
    """Create a writer that runs ``process_batch`` per batch and commits the result with the batch ID.

    If Spark replays an already committed batch after a crash, it is recognized by its ID and skipped.
    After a restore, the next start reprocesses the files of the rolled-back batches. The writer
    processes all available data and stops; set a different trigger to keep it running.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Batch IDs are scoped to a checkpoint, which is identified by the query ID.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        store = Store(spark, store_path)
        batch_lag = batch_id - get_last_batch_id(store.notes, query_id)
        if batch_lag > 1:
            raise RuntimeError(
                f"Batches were withdrawn from {store_path}. Start the job again."
            )
        if batch_lag == 1:
            process_batch(store, batch)
            compact_recent(store)
            record_batch(store, job, query_id, batch_id)
            store.commit()

    class ResumingWriter(DataStreamWriter):
        def start(self, *args: Any, **options: Any) -> StreamingQuery:
            checkpoint_dir = resolve_checkpoint_dir(
                Store(stream.sparkSession, store_path), job
            )
            return super().start(*args, **options, checkpointLocation=checkpoint_dir)

    return ResumingWriter(stream).foreachBatch(commit_batch).trigger(availableNow=True)
