"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCUMENTS = {"doc_id": "bigint", "text": "string"}

# Names that collide with the operators' internal or output columns, or that need escaping in SQL.
COLLIDING_COLUMN_NAMES = [
    *"doc_key bytes lines chunk spans removed fingerprint component found hit_words".split(),
    *"strength label feature token copy place corpus vector node leaf count".split(),
    *("Score", "RATE", "Shard", "Kept", "_salt", "_n_tasks", "_carried_0", "a.b`c d"),
]

Document = tuple[int | None, str | None]


def generate_prose(
    rng: Random, n_words: int, syllables: str = "ka lo mi nu pe ra si tö"
) -> str:
    """Generate sentences of pseudo-words built from random syllables."""
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice([""] * 9 + [",", "."]) for word in words
    ).capitalize()


def make_documents_df(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[Document]
) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text)`` pairs."""
    pairs = rows.items() if isinstance(rows, Mapping) else rows
    return create_df(
        spark, DOCUMENTS, (dict(zip(DOCUMENTS, pair)) for pair in pairs)
    ).repartition(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMN_NAMES``, using its name as a literal value."""
    return rows.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def assert_clashing_columns_preserved(rows: list[dict], *overwritten: str) -> None:
    """Assert that the ``overwritten`` columns changed and all other colliding columns did not."""
    assert rows
    for row in rows:
        assert {
            name for name in COLLIDING_COLUMN_NAMES if row.get(name) != name
        } == set(overwritten)
