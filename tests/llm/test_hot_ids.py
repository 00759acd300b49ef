"""Test that a skewed document ID does not change results or concentrate its rows in one task."""

from collections import Counter
from random import Random

import pytest

from homesift.llm.domains import train_domain_classifier
from homesift.llm.line_dedup import remove_repeated_chunks
from homesift.llm.mixing import MixtureConfig, resample_by_domain
from homesift.llm.simhash import with_simhash_groups
from homesift.llm.substring_dedup import remove_repeated_strings
from tests.helpers import LARGE_SCALE_SETTINGS, collect_rows, override_spark_conf
from tests.llm.corpus import make_documents_df, generate_prose, with_clashing_columns


def mix_single_domain(docs):
    classifier = train_domain_classifier(
        docs.selectExpr("text", "'web' AS domain"), ["web"]
    )
    return resample_by_domain(docs, classifier, MixtureConfig({"web": 1}))


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_chunks,
        remove_repeated_strings,
        with_simhash_groups,
        mix_single_domain,
    ],
)
def test_skewed_id_rows_stay_distributed_across_partitions(spark, operator):
    rng = Random(1)
    texts = sorted(
        "\n".join(generate_prose(rng, 6) for _ in range(15)) for _ in range(4)
    )
    skewed_rows = (
        [(9, texts[-1])] * 600 + [(9, texts[0]), (9, None)] + [(None, texts[1])] * 60
    )
    docs = make_documents_df(
        spark, [*enumerate(texts), *skewed_rows, (10, texts[-1])]
    ).repartition(24)
    docs = with_clashing_columns(docs)
    expected = collect_rows(operator(docs))

    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        actual = collect_rows(
            operator(docs).selectExpr("*", "spark_partition_id() AS task")
        )
    counts_by_id_and_partition = Counter(
        (row["doc_id"], row.pop("task")) for row in actual
    )
    assert max(counts_by_id_and_partition.values()) < 400
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
