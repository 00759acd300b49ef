"""Queries that run each operator with production settings on a full table in a data directory."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from homesift.functions.sql import with_columns
from homesift.llm.chat_repair import repair_and_render
from homesift.llm.columns import TEXT_BYTES
from homesift.llm.decontamination import with_benchmark_hits
from homesift.llm.embedding_dedup import with_embedding_groups
from homesift.llm.lexical_search import rank_documents
from homesift.llm.line_dedup import remove_repeated_chunks
from homesift.llm.mixing import MixtureConfig, with_mixing_rates
from homesift.llm.neighbours import index_vectors
from homesift.llm.quality import score_expr
from homesift.llm.recipe import (
    IS_HELD_OUT,
    LANGUAGE_WEIGHTS,
    N_SHARDS,
    fit_language_classifier,
    fit_quality_model,
    table,
)
from homesift.llm.sharding import with_shards
from homesift.llm.simhash import with_simhash_groups
from homesift.llm.substring_dedup import remove_repeated_strings
from homesift.llm.warc import read_archives, write_archives
from homesift.operators.skew import saved
from homesift.session import new_work_path

# DuckDB reference implementations of the queries with the same names. Not designed to scale.
BENCHMARK_OVERLAP_SQL = (files(__package__) / "sql/benchmark_overlap.sql").read_text(
    "utf-8"
)
ARCHIVED_PAGES_SQL = (files(__package__) / "sql/archived_pages.sql").read_text("utf-8")
RANKED_DOCUMENTS_SQL = (files(__package__) / "sql/ranked_documents.sql").read_text(
    "utf-8"
)


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the minimum-cost role repair to each conversation and render it for training."""
    return repair_and_render(table(spark, data_dir, "conversations"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum for a loader to verify."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    docs = with_columns(
        docs, size=f"length({TEXT_BYTES}) + 1L", text_crc32=f"crc32({TEXT_BYTES})"
    )
    return with_shards(docs, N_SHARDS).selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        *("int(NULL) AS grown_shard", "row_no"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_hits(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a cluster of near-duplicate vectors."""
    clustered = with_embedding_groups(table(spark, data_dir, "embeddings"))
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target share of tokens."""
    docs = table(spark, data_dir, "documents")
    docs_with_rates = with_mixing_rates(
        docs, fit_language_classifier(docs), MixtureConfig(LANGUAGE_WEIGHTS)
    )
    share_exprs = (
        f"posteriors['{language}'] AS share_{language}" for language in LANGUAGE_WEIGHTS
    )
    return docs_with_rates.selectExpr(
        "doc_id", "source", "lang", "n_tokens", *share_exprs, "rate", "n_copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the blocks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and return the records read back from them."""
    archives = write_archives(
        table(spark, data_dir, "pages"), new_work_path(spark, "archives")
    )
    records = read_archives(archives)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each text is covered by 100-byte substrings seen earlier in the corpus."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = "aggregate(removed, 0L, (total, run) -> total + run.stop - run.start)"
    return with_columns(remove_repeated_strings(docs), n_removed=n_removed).selectExpr(
        "doc_id",
        "length(kept) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clustered = with_simhash_groups(table(spark, data_dir, "documents"))
    fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return clustered.selectExpr("doc_id", fingerprint, "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the held-out third of labels."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality_model(docs, table(spark, data_dir, "labels"))
    strengths = saved(
        docs.select("doc_id", model.ranker.strength_of_text().alias("strength"))
    )
    scored = with_columns(
        strengths, score=score_expr("strength", model.threshold(strengths))
    )
    predicted = "int(score >= 0.5) AS predicted"
    return scored.selectExpr("doc_id", f"{IS_HELD_OUT} AS held_out", "score", predicted)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of each vector with an id divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    return index_vectors(vectors, k=20).nearest(vectors.filter("vec_id % 20 = 0"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark, k=50)
