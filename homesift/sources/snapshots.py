"""Read and write the fetcher's snapshot files (Parquet or JSON Lines)."""

from pyspark.sql import DataFrame, SparkSession

from homesift.functions.sql import with_columns
from homesift.functions.text import parse_json
from homesift.schemas import PAGE_KIND, PAGE_SNAPSHOTS, SNAPSHOT_KEY, to_ddl
from homesift.sources.tables import read_table

# The default JSON timestamp format only has millisecond precision.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_HAS_SNAPSHOT_KEY = " AND ".join(f"{column} IS NOT NULL" for column in SNAPSHOT_KEY)


def write_snapshots_json(snapshots: DataFrame, path: str) -> None:
    """Write snapshots to a new folder of JSON Lines files."""
    snapshots.write.option("timestampNTZFormat", _TIMESTAMP_FORMAT).json(path)


def read_snapshots(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read the snapshots under ``path``.

    A record is invalid if it is malformed or is missing its crawl ID, URL or fetch time. Invalid
    records and their source file paths are written to a new table at ``quarantine_path``. If no
    quarantine path is given, they fail the job.
    """
    if file_format not in _READERS:
        raise ValueError(
            f"Snapshots are stored as parquet or json, not as {file_format}."
        )
    records = _READERS[file_format](spark, path)
    columns = [name for name in (*PAGE_SNAPSHOTS, PAGE_KIND) if name in records.columns]
    if quarantine_path is None:
        error_expr = "raise_error('Unreadable snapshot in ' || file_path)"
        return records.filter(f"if(is_readable, true, {error_expr})").select(*columns)
    records.filter("NOT is_readable").select("file_path", "record").write.parquet(
        quarantine_path
    )
    return records.filter("is_readable").select(*columns)


def _read_parquet_records(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, PAGE_SNAPSHOTS, path).selectExpr(
        "*",
        "_metadata.file_path",
        "to_json(struct(*)) AS record",
        f"{_HAS_SNAPSHOT_KEY} AS is_readable",
    )


def _read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse each line in full, as Spark's JSON source misses malformed values in pruned columns."""
    lines = spark.read.text(path).selectExpr("_metadata.file_path", "value AS record")
    schema = to_ddl({**PAGE_SNAPSHOTS, "flawed": "string"})
    parsed = parse_json("record", schema, columnNameOfCorruptRecord="flawed")
    records = lines.filter(r"record RLIKE '\\S'").selectExpr(
        "*", f"inline_outer(array({parsed}))"
    )
    return with_columns(records, is_readable=f"flawed IS NULL AND {_HAS_SNAPSHOT_KEY}")


_READERS = {"parquet": _read_parquet_records, "json": _read_json_records}
