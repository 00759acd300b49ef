"""End-to-end tests of the corpus queries and pipeline on full tables."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from homesift.llm import queries
from homesift.llm.recipe import LANGUAGE_WEIGHTS, N_SHARDS, table
from homesift.sources.tables import write_table
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    run_duckdb_sql,
    read_parquet_rows,
)
from tests.llm import plain
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    assert_clashing_columns_preserved,
    with_clashing_columns,
)

PIPELINE_TABLES = ("documents", "labels", "benchmark")


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_parquet_rows(folder, "documents")
    }


def write_tables(source_dir: str, target_dir, transform) -> str:
    for name in PIPELINE_TABLES:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(transform(name, source_table), target_dir / f"{name}.parquet")
    return str(target_dir)


def assert_balanced_contiguous_shards(rows):
    assert sorted(row["slot"] * N_SHARDS + row["shard"] for row in rows) == list(
        range(len(rows))
    )


def test_benchmark_overlap_matches_reference_sql(spark, folder):
    expected = run_duckdb_sql(queries.BENCHMARK_OVERLAP_SQL, folder)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(collect_rows(queries.benchmark_overlap(spark, folder)), expected)


def test_archived_pages_match_reference_sql(spark, folder):
    expected = run_duckdb_sql(queries.ARCHIVED_PAGES_SQL, folder)
    assert_same_rows(collect_rows(queries.archived_pages(spark, folder)), expected)


def test_ranked_documents_match_reference_sql(spark, data_root):
    expected = run_duckdb_sql(queries.RANKED_DOCUMENTS_SQL, f"{data_root}/sf0.1")
    assert expected
    assert_same_rows(
        collect_rows(queries.ranked_documents(spark, f"{data_root}/sf0.1")), expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_neighbours_have_high_recall_against_brute_force(
    spark, data_root, scale
):
    embedding_rows = read_parquet_rows(f"{data_root}/{scale}", "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in embedding_rows}
    expected = set()
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        nearest = sorted(
            vectors.keys() - {query_id}, key=lambda n: -vectors[n] @ vectors[query_id]
        )
        expected.update((query_id, vec_id) for vec_id in nearest[:20])
    actual = collect_rows(queries.nearest_neighbours(spark, f"{data_root}/{scale}"))
    scores = {(row["query_id"], row["vec_id"]): row["score"] for row in actual}
    assert len(scores) == len(actual) == len(expected)
    assert scores == pytest.approx(
        {(a, b): vectors[a] @ vectors[b] for a, b in scores}, rel=1e-12
    )
    assert len(scores.keys() & expected) >= 0.9 * len(expected)


def test_deduplicated_strings_match_brute_force(spark, folder, texts):
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(texts[doc_id].encode()),
            "n_removed": len(texts[doc_id].encode()) - len(result["kept"]),
            "n_spans": len(result["removed"]),
            "kept_sha256": hashlib.sha256(result["kept"]).hexdigest(),
        }
        for doc_id, result in plain.remove_duplicate_substrings(texts).items()
    ]
    assert_same_rows(
        collect_rows(queries.deduplicated_strings(spark, folder)), expected
    )


def test_deduplicated_lines_match_reference_implementation(spark, folder, texts):
    rows = collect_rows(queries.deduplicated_lines(spark, folder))
    actual = {row["doc_id"]: row["text"] for row in rows}
    assert actual == plain.remove_duplicate_chunks(texts) != texts


def test_simhash_groups_match_brute_force(spark, folder, texts):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    component_ids = plain.cluster_simhashes(fingerprints)
    expected = [
        {
            "doc_id": n,
            "fingerprint": f"{fingerprints[n]:016x}",
            "component_id": component_id,
            "kept": n == component_id,
        }
        for n, component_id in component_ids.items()
    ]
    assert_same_rows(collect_rows(queries.simhash_groups(spark, folder)), expected)


def test_embedding_groups_have_high_link_recall_against_brute_force(
    spark, data_root, tmp_path
):
    embedding_rows = read_parquet_rows(f"{data_root}/sf0.1", "embeddings")
    rng = np.random.default_rng(0)
    # Add synthetic near-duplicates with cosine similarities on both sides of the threshold.
    for vec_id, row in enumerate(embedding_rows[:300] * 2, 10**6):
        noisy_embedding = row["embedding"] + rng.normal(0, 0.05, len(row["embedding"]))
        embedding_rows.append({"vec_id": vec_id, "embedding": noisy_embedding.tolist()})
    pq.write_table(
        pa.Table.from_pylist(embedding_rows), tmp_path / "embeddings.parquet"
    )
    vectors = np.array([row["embedding"] for row in embedding_rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    expected = {row["vec_id"]: n for row, n in zip(embedding_rows, n_links)}
    actual = collect_rows(queries.embedding_groups(spark, str(tmp_path)))
    assert len(actual) == len(embedding_rows)
    assert all(row["n_links"] <= expected[row["vec_id"]] for row in actual)
    assert sum(row["n_links"] for row in actual) >= 0.98 * sum(expected.values()) > 1000


def test_shuffled_shards_contain_each_document_once(spark, folder, texts):
    rows = collect_rows(queries.shuffled_shards(spark, folder))
    expected = {
        n: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
    assert_balanced_contiguous_shards(rows)


def test_repaired_chats_are_valid_and_preserve_all_turns(spark, folder):
    chats_by_id = {
        row["conv_id"]: row
        for row in collect_rows(queries.repaired_chats(spark, folder))
    }
    for turn in read_parquet_rows(folder, "conversations"):
        chat = chats_by_id[turn["conv_id"]]
        assert turn["text"] in chat["text"]
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role in chat["roles"]))


def test_mixing_rates_meet_target_language_weights(spark, folder):
    token_counts = Counter()
    for row in collect_rows(queries.mixing_rates(spark, folder)):
        token_counts[row["lang"]] += row["rate"] * row["n_tokens"]
    shares = {
        language: count / token_counts.total()
        for language, count in token_counts.items()
    }
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.01)


@pytest.mark.parametrize("query", [queries.mixing_rates, queries.deduplicated_lines])
def test_mixing_and_line_dedup_use_no_python_udfs(
    spark, data_root, query, monkeypatch, capsys
):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    query(spark, f"{data_root}/sf0.001").explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, folder, tmp_path
):
    quality = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(folder, "labels")
    }
    rows = collect_rows(queries.quality_scores(spark, folder))
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in quality]
    assert (
        np.mean([row["predicted"] == quality[row["doc_id"]] for row in held_out])
        >= 0.97
    )

    def flip_held_out_labels(name: str, source_table: pa.Table) -> pa.Table:
        if name != "labels":
            return source_table
        flipped = quality | {
            row["doc_id"]: 1 - quality[row["doc_id"]] for row in held_out
        }
        return pa.table({"doc_id": list(flipped), "quality": list(flipped.values())})

    flipped_folder = write_tables(folder, tmp_path, flip_held_out_labels)
    assert_same_rows(collect_rows(queries.quality_scores(spark, flipped_folder)), rows)


def test_each_pipeline_stage_produces_expected_output(spark, folder, texts, tmp_path):
    docs, outputs = table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table(spark, folder, "documents").dtypes
        docs = write_table(stage(spark, docs, folder), f"{tmp_path}/{name}")
        outputs[name] = {row["doc_id"]: row for row in collect_rows(docs)}
        assert len(outputs[name]) == docs.count()

    labels = read_parquet_rows(folder, "labels")
    assert (
        np.mean(
            [(row["doc_id"] in outputs["quality"]) == row["quality"] for row in labels]
        )
        >= 0.98
    )
    fingerprints = {
        doc_id: plain.simhash(texts[doc_id]) for doc_id in outputs["quality"]
    }
    component_ids = plain.cluster_simhashes(fingerprints)
    assert (
        set(outputs["near_dedup"])
        == set(component_ids.values())
        < set(outputs["quality"])
    )

    items = [
        (row["item_id"], row["text"]) for row in read_parquet_rows(folder, "benchmark")
    ]
    hits = plain.find_benchmark_hits(
        {doc_id: texts[doc_id] for doc_id in outputs["near_dedup"]}, items
    )
    assert (
        set(outputs["decontamination"])
        == {n for n in hits if not hits[n]["hit_words"]}
        < set(hits)
    )

    def compute_english_share(rows) -> float:
        n_tokens = [len(row["text"].split()) for row in rows]
        return np.average([row["lang"] == "en" for row in rows], weights=n_tokens)

    before, after = (
        compute_english_share(outputs[name].values())
        for name in ("decontamination", "mixing")
    )
    assert (
        abs(after - LANGUAGE_WEIGHTS["en"]) < abs(before - LANGUAGE_WEIGHTS["en"]) / 2
    )
    assert (
        set(outputs["sharding"])
        == set(outputs["mixing"])
        < set(outputs["decontamination"])
    )
    assert_balanced_contiguous_shards(outputs["sharding"].values())


def test_pipeline_handles_edge_case_rows_and_clashing_columns(
    spark, data_root, tmp_path
):
    def add_edge_cases(name: str, source_table: pa.Table) -> pa.Table:
        rows = source_table.to_pylist()
        rows_with_nulls = [
            {**row, column: None}
            for row, column in zip(rows[10:], source_table.column_names * 3)
        ]
        rows = [
            *rows,
            *rows[:10],
            *rows_with_nulls,
            dict.fromkeys(source_table.column_names),
        ]
        clashing_columns = {name: name for name in COLLIDING_COLUMN_NAMES}
        return pa.Table.from_pylist([row | clashing_columns for row in rows])

    edge_case_folder = write_tables(f"{data_root}/sf0.001", tmp_path, add_edge_cases)
    rows = collect_rows(corpus_pipeline.run(spark, edge_case_folder))
    assert_clashing_columns_preserved(rows, "Shard")
    assert_balanced_contiguous_shards(rows)
    assert len({row["text"] for row in rows}) == len(rows) > 50


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_and_very_long_texts(spark, data_root, name, stage):
    folder = f"{data_root}/sf0.001"
    source_table = pq.read_table(f"{folder}/documents.parquet")
    benchmark_text = max(
        (row["text"] for row in read_parquet_rows(folder, "benchmark")), key=len
    )
    long_text = " ".join(f"word{n}" for n in range(300_000))
    # Synthetic edge-case texts.
    edge_cases = {
        -6: None,
        -5: "",
        -4: " \n",
        -3: long_text,
        -2: long_text,
        -1: f"{long_text[::-1]} {benchmark_text}",
    }
    rows = [
        *source_table.to_pylist(),
        *({"doc_id": n, "text": text} for n, text in edge_cases.items()),
    ]
    docs = spark.createDataFrame(
        pa.Table.from_pylist(rows, source_table.schema)
    ).repartition(3)

    output_rows = collect_rows(stage(spark, with_clashing_columns(docs), folder))
    assert_clashing_columns_preserved(
        output_rows, *(["Shard"] if name == "sharding" else [])
    )
    texts = {row["doc_id"]: row["text"] for row in output_rows if row["doc_id"] < 0}
    assert texts.items() <= edge_cases.items()
    expected = {
        "near_dedup": {-6, -3, -1},
        "decontamination": {*edge_cases} - {-1},
        "sharding": {*edge_cases},
    }
    assert texts.keys() == expected.get(name, texts.keys())


def test_underrepresented_language_does_not_shrink_mixture(spark, folder, caplog):
    docs = table(spark, folder, "documents")
    spanish_df = docs.where("lang = 'es'").sort("doc_id").limit(3)
    imbalanced_df = docs.where("lang != 'es'").union(spanish_df)
    assert (
        corpus_pipeline.mix_languages(spark, imbalanced_df, folder).count()
        > 0.6 * imbalanced_df.count()
    )
    assert re.search("short of target: .*'es'", caplog.text)


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    empty_tables_folder = write_tables(
        folder, tmp_path, lambda _, source_table: source_table[:0]
    )
    assert collect_rows(corpus_pipeline.run(spark, empty_tables_folder)) == []


def test_cli_writes_output_partitioned_by_shard(spark, data_root, tmp_path):
    corpus_pipeline.main([f"{data_root}/sf0.001", f"{tmp_path}/shards"])
    assert len(list(tmp_path.glob("shards/shard=*"))) == N_SHARDS
    assert_balanced_contiguous_shards(
        collect_rows(spark.read.parquet(f"{tmp_path}/shards"))
    )
