"""Pipeline that turns raw documents into shuffled shards of training text.

Each stage consumes the previous stage's output. The output is checkpointed to shared storage and
read back, so losing an executor never forces recomputation of anything before the current stage.

Every stage processes texts of any length without truncation, returns an empty result for empty
input, and passes extra columns through unchanged, regardless of their names.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from homesift.llm import recipe
from homesift.llm.decontamination import drop_contaminated
from homesift.llm.mixing import MixtureConfig, resample_by_domain
from homesift.llm.quality import drop_low_quality
from homesift.llm.sharding import with_shards, write_shards
from homesift.llm.simhash import drop_near_duplicates
from homesift.session import new_work_path, start_session
from homesift.sources.tables import write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. Keep all rows if either label has no examples.

    Null text is scored as empty, and long text is not truncated. Duplicate rows are kept or dropped
    together. All columns are preserved, and empty input returns an empty result.
    """
    return drop_low_quality(
        docs, recipe.fit_quality_model(docs, recipe.table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, and deduplicate exact rows.

    Null and blank texts form one cluster, and long text is fingerprinted in full. All columns are
    preserved, and empty input returns an empty result.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item, including their duplicates.

    Null and empty texts never match, and long text is searched in full. All columns are preserved,
    and empty input returns an empty result.
    """
    return drop_contaminated(docs, recipe.table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a fixed fraction of the tokens toward the target language mix, without upsampling.

    A language with too few tokens is kept in full, and its shortfall is logged. Language is detected
    from the full text, so documents without a language label are sampled like any other. Null and
    empty texts count as zero tokens and are sampled at random. Duplicate rows are kept or dropped
    together. All columns are preserved, and empty input returns an empty result.
    """
    mixture = MixtureConfig(
        recipe.LANGUAGE_WEIGHTS, max_rate=1, corpus_share=recipe.MIX_TOKEN_FRACTION
    )
    return resample_by_domain(docs, recipe.fit_language_classifier(docs), mixture)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique position: ``row_no``, ``shard`` and ``slot``.

    Rows with null, empty or very long text are included. Existing columns with these three names are
    overwritten, all others are preserved, and empty input returns an empty result.
    """
    return with_shards(docs, recipe.N_SHARDS)


STAGES: list[tuple[str, Stage]] = [
    ("quality", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_languages),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Extra columns are passed through."""
    work_dir = new_work_path(spark, "corpus")
    docs = recipe.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session()
    write_shards(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
