"""Read and write ledgers of attempted URLs that are kept outside a store."""

from pyspark.sql import DataFrame, SparkSession

from homesift.functions.sql import quote
from homesift.schemas import URL_LEDGER
from homesift.sources.files import HadoopFileSystem
from homesift.sources.tables import (
    conform_to_schema,
    require_non_null,
    read_input,
    read_table,
)

# The text reader splits lines on CR or LF, and drops a byte order mark at the start of a file.
_IS_SINGLE_LINE_URL = f"url NOT RLIKE {quote(r'[\r\n]|^\x{FEFF}')}"


def read_ledger(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a ledger from a Parquet table, or from ``text`` files with one URL per line.

    A missing ledger is read as empty. Any other failure raises, because treating an unreadable
    ledger as empty would cause every ad to be fetched again.
    """
    if file_format not in ("parquet", "text"):
        raise ValueError(
            f"A ledger is stored as parquet or text, not as {file_format}."
        )
    if not HadoopFileSystem(spark, path).exists(path):
        return read_table(spark, URL_LEDGER)
    if file_format == "text":
        lines = spark.read.text(path).selectExpr("value AS url", "0 AS run_id")
        return conform_to_schema(lines, URL_LEDGER)
    return require_non_null(read_input(spark, "url_ledger", path), ["url"])


def write_ledger_text(
    ledger: DataFrame, path: str, unwritable: str | None = None
) -> None:
    """Write one ``url`` per line to a new folder of text files.

    A URL containing a line break would be read back as two. Such URLs are quarantined in a new
    Parquet table at ``unwritable``, or fail the job if that path is not given.
    """
    urls = ledger.select("url")
    if unwritable is None:
        error_expr = "raise_error('This URL does not fit on one line: ' || url)"
        urls.filter(f"if({_IS_SINGLE_LINE_URL}, true, {error_expr})").write.text(path)
    else:
        urls.filter(f"NOT ({_IS_SINGLE_LINE_URL})").write.parquet(unwritable)
        urls.filter(_IS_SINGLE_LINE_URL).write.text(path)
