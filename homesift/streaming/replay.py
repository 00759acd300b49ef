"""Backfill a streaming job by replaying a stored table as a series of file deliveries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from homesift.functions.sql import exprs, with_columns
from homesift.operators.skew import lookup_join, materialize_with_stats
from homesift.plans.mirroring import mirror_store, recover_store
from homesift.session import new_work_path
from homesift.sources.files import HadoopFileSystem
from homesift.sources.store import Store
from homesift.streaming.feeds import read_file_stream

N_DELIVERIES = 3

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16
# A row group is read by a single task, so cap its size at Spark's minimum split size.
_ROW_GROUP_BYTES = 4 * 1024 * 1024

# Builds a streaming job's writer from its input stream and store path.
StreamingJob = Callable[[DataFrame, str], DataStreamWriter]


def split_round_robin(df: DataFrame, n_deliveries: int = N_DELIVERIES) -> DataFrame:
    """Assign rows to deliveries round-robin, so duplicates are split up and most rows are late."""
    return with_columns(df, delivery=f"monotonically_increasing_id() % {n_deliveries}")


def split_by_url(snapshots: DataFrame, n_deliveries: int = N_DELIVERIES) -> DataFrame:
    """Assign snapshots to deliveries by URL hash, which separates most pages from their links."""
    return with_columns(snapshots, delivery=f"crc32(url) % {n_deliveries}")


def split_by_record_range(
    records: DataFrame, n_deliveries: int = N_DELIVERIES
) -> DataFrame:
    """Assign each delivery a contiguous range of record IDs."""
    min_id, max_id = (
        records.selectExpr("min(record_id)", "max(record_id)").fillna(0).first()
    )
    offset_expr = f"CAST(record_id AS decimal(20)) - {min_id}"
    return with_columns(
        records, delivery=f"({offset_expr}) * {n_deliveries} DIV {max_id - min_id + 1}"
    )


def split_by_day_range(
    snapshots: DataFrame, n_deliveries: int = N_DELIVERIES
) -> DataFrame:
    """Assign each delivery a contiguous range of crawl start dates, keeping crawls intact."""
    dated_df, min_day, max_day = _with_crawl_day(snapshots)
    delivery_expr = f"(day - {min_day}) * {n_deliveries} DIV {max_day - min_day + 1}"
    return with_columns(dated_df, delivery=delivery_expr).drop("day")


def split_last_days(snapshots: DataFrame, n_days: int = 1) -> DataFrame:
    """Assign whole crawls to an initial load, then daily deliveries for the last ``n_days``."""
    dated_df, _, max_day = _with_crawl_day(snapshots)
    return with_columns(
        dated_df, delivery=f"greatest(day - {max_day} + {n_days}, 0)"
    ).drop("day")


def replay(df: DataFrame, job: StreamingJob, store_path: str) -> Store:
    """Replay ``df`` with ``run_deliveries`` and return the resulting store."""
    run_deliveries(df, job, store_path)
    return Store(df.sparkSession, store_path)


def replay_with_failover(df: DataFrame, job: StreamingJob, folder: str) -> Store:
    """Like ``replay``, but fail over to a store recovered from a mirror before the last delivery.

    The mirror is taken after the first delivery, so the job must also reprocess those in between.
    """
    spark, (stream, deliveries) = df.sparkSession, _stage_deliveries(df)
    store_path = f"{folder}/store"
    mirror_path = f"{folder}/mirror"
    for index, land_delivery in enumerate(deliveries):
        if 0 < index == len(deliveries) - 1:
            store_path = recover_store(spark, mirror_path, f"{folder}/recovered").path
        land_delivery()
        job(stream, store_path).start().awaitTermination()
        if index == 0:
            mirror_store(Store(spark, store_path), mirror_path)
    return Store(spark, store_path)


def run_deliveries(
    df: DataFrame, job: StreamingJob, store_path: str
) -> DataStreamWriter:
    """Land ``df`` one ``delivery`` at a time, running ``job`` to completion after each.

    Every run after the first therefore resumes from the job's checkpoint. Returns the job's
    writer, which can be restarted.
    """
    stream, deliveries = _stage_deliveries(df)
    writer = job(stream, store_path)
    for land_delivery in deliveries:
        land_delivery()
        writer.start().awaitTermination()
    return writer


def _stage_deliveries(df: DataFrame) -> tuple[DataFrame, list[Callable[[], None]]]:
    """Stage ``df``; return a new landing folder's stream and ordered callbacks to land its data."""
    spark = df.sparkSession
    folder = new_work_path(spark, "replay")
    staging = f"{folder}/staging"
    landing = f"{folder}/landing"
    _write_deliveries(df, staging)
    fs = HadoopFileSystem(spark, folder)
    fs.make_folder(landing)
    schema = {name: data_type for name, data_type in df.dtypes if name != "delivery"}
    delivery_ids = sorted(int(name.partition("=")[2]) for name in fs.names_in(staging))
    callbacks = [
        partial(fs.rename, f"{staging}/delivery={n}", f"{landing}/{n}")
        for n in delivery_ids
    ]
    return read_file_stream(spark, schema, landing), callbacks


def _write_deliveries(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by delivery, using concurrent writers to avoid a sort and spill."""
    conf = df.sparkSession.conf
    original_limit = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, _MAX_OPEN_FILES)
    try:
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy("delivery").parquet(path)
    finally:
        conf.set(_OPEN_FILES, original_limit)


def _with_crawl_day(snapshots: DataFrame) -> tuple[DataFrame, int, int]:
    """Add ``day``, each crawl's start date in epoch days, and also return its min and max."""
    start_day_expr = "unix_date(date(min(fetched_at))) AS day"
    crawls = snapshots.groupBy("crawl_id").agg(*exprs(start_day_expr))
    crawls = materialize_with_stats(
        crawls, figures=["coalesce(min(day), 0)", "coalesce(max(day), 0)"]
    )
    return lookup_join(snapshots, crawls, ["crawl_id"]), *crawls.figures
