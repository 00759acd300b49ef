"""Read and write Parquet tables with explicit schemas, and load the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from homesift import schemas
from homesift.schemas import Schema, to_ddl
from homesift.site_profile import SiteRules
from homesift.sources.files import HadoopFileSystem
from homesift.wording import Labels, Vocabulary

# Labels and terms are compiled into expressions, which only suits small, per-site lookup tables.
_MAX_LOOKUP_ROWS = 10_000


def read_table(
    spark: SparkSession, schema: Schema, *paths: str, **options: bool
) -> DataFrame:
    """Read the Parquet files under zero or more ``paths``. Missing columns are read as null."""
    if not paths:
        return conform_to_schema(spark.range(0).limit(0).select(), schema)
    return spark.read.schema(to_ddl(schema)).options(**options).parquet(*paths)


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one of the ``INPUT_TABLES``, rejecting data that lacks its required columns."""
    df = read_table(spark, schemas.INPUT_TABLES[name], path)
    require_columns(spark, path, schemas.REQUIRED_COLUMNS[name])
    return df


def require_columns(spark: SparkSession, path: str, required: Sequence[str]) -> None:
    """Raise if the Parquet data at ``path`` lacks a column, which would otherwise read as null."""
    fs = HadoopFileSystem(spark, path)
    actual_columns = fs.parquet_columns(path) if fs.exists(path) else None
    if actual_columns is not None and (
        missing := set(required) - set(map(str.lower, actual_columns))
    ):
        raise ValueError(
            f"The table at {path} lacks the columns {', '.join(sorted(missing))}."
        )


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Make a file scan fail, reporting the source file, if any of ``columns`` contains a null."""
    for column in columns:
        error_expr = f"raise_error('A row has no {column} in ' || _metadata.file_path)"
        df = df.filter(f"if({column} IS NOT NULL, true, {error_expr})")
    return df


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. The path must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def conform_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, filling missing columns with null."""
    actual_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({name if name in actual_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def ensure_parallelism(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` if the partition count is below half the default parallelism.

    HTML compresses so well that a single input split can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


class InputTables:
    """Reader for the tables in a data folder, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self._folder}/{name}.parquet"

    def page_snapshots(self) -> DataFrame:
        """Read the snapshots, with one row per stored fetch of an index page or ad page."""
        return self._read("page_snapshots")

    def snapshots_to_parse(self) -> DataFrame:
        """Read ``page_snapshots``, repartitioned if needed for jobs dominated by HTML parsing."""
        return ensure_parallelism(self.page_snapshots(), schemas.SNAPSHOT_KEY)

    def crawl_plan(self) -> DataFrame:
        """Read the crawl plan, with one row per scheduled crawl of a region."""
        return self._read("crawl_plan")

    def url_ledger(self) -> DataFrame:
        """Read the ledger of attempted URLs, with one row per line."""
        return self._read("url_ledger")

    def raw_listings(self) -> DataFrame:
        """Read the feed of raw, uncleaned listing records."""
        return self._read("raw_listings")

    def listings(self) -> DataFrame:
        """Read the typed listings stored by previous runs."""
        return self._read("listings")

    def described_listings(self) -> DataFrame:
        """Read typed listings with attributes in free text and many structured fields left blank."""
        return ensure_parallelism(self._read("described_listings"), ["listing_id"])

    def legacy_files(self) -> DataFrame:
        """Read the CSV files from legacy installations, with one row per file."""
        return ensure_parallelism(self._read("legacy_files"), ["file_id"])

    def log_lines(self) -> DataFrame:
        """Read the logs from legacy installations, with one row per line."""
        return self._read("log_lines")

    def pages(self) -> DataFrame:
        """Read the pages from other sites."""
        return ensure_parallelism(self._read("pages"), ["page_id"])

    def labels(self) -> Labels:
        """Load the site's labels from the ``field_labels`` table."""
        rows = self._wording("field_labels")
        labels: dict[str, list[str]] = {}
        for row in sorted(rows, key=lambda row: (row.precedence, row.label)):
            labels.setdefault(row.field, []).append(row.label)
        return labels

    def vocabulary(self) -> Vocabulary:
        """Load the site's terms and their replacements from the ``vocabulary`` table."""
        rows = self._wording("vocabulary")
        vocabulary: dict[str, dict[str, str]] = {}
        for row in sorted(rows, key=lambda row: (row.step_no, row.term)):
            vocabulary.setdefault(row.field, {})[row.term] = row.replacement
        return vocabulary

    def rules(self) -> SiteRules:
        """Build site rules from the default layout and the stored labels and vocabulary."""
        return SiteRules(labels=self.labels(), vocabulary=self.vocabulary())

    def _read(self, name: str) -> DataFrame:
        return read_input(self._spark, name, self.path(name))

    def _wording(self, name: str) -> list[Row]:
        rows = self._read(name).take(_MAX_LOOKUP_ROWS + 1)
        if len(rows) > _MAX_LOOKUP_ROWS:
            raise ValueError(f"The table {name} has more than {_MAX_LOOKUP_ROWS} rows.")
        return rows
