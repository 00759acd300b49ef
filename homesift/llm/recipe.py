"""Tables, settings and models shared by the queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession

from homesift.llm.domains import DomainClassifier, train_domain_classifier
from homesift.llm.quality import QualityModel, train_quality_model

N_SHARDS = 16
# Target share of the training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.18, "es": 0.13}
# Fraction of tokens the pipeline keeps when mixing, since it never upsamples documents.
MIX_TOKEN_FRACTION = 0.8
# Selects the documents whose labels are held out for evaluating the quality model.
IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 3 = 1"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model, excluding the held-out labels."""
    return train_quality_model(docs, labels.filter(f"NOT ({IS_HELD_OUT})"))


def fit_language_classifier(docs: DataFrame) -> DomainClassifier:
    """Train a classifier for the mixture's languages on the documents that have a ``lang``."""
    labelled = docs.selectExpr("text", "lang AS domain")
    return train_domain_classifier(labelled, list(LANGUAGE_WEIGHTS))
