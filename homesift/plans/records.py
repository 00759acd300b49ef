"""Clean a feed of raw records and load it into a store."""

from pyspark.sql import DataFrame

from homesift import schemas
from homesift.operators.cleaning import clean_offers, filter_rejected, validate
from homesift.sources.store import Store, Table
from homesift.wording import GREEK_VOCABULARY, Vocabulary

CLEAN_RECORDS = Table("clean_records", schemas.CLEAN_RECORDS)
QUARANTINE = Table("quarantine", schemas.REJECTED_RECORDS)


def clean_or_quarantine_records(
    store: Store, records: DataFrame, vocabulary: Vocabulary = GREEK_VOCABULARY
) -> None:
    """Write valid records to ``CLEAN_RECORDS`` and rejects to ``QUARANTINE``, without committing."""
    validated = validate(records)
    store.add(CLEAN_RECORDS, clean_offers(validated, vocabulary))
    store.add(QUARANTINE, filter_rejected(validated))
