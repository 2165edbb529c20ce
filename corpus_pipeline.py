"""Turns raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last return rows of `docs` unchanged, including extra columns of any name. Every stage treats
null text as empty and a null id or source as a regular value, never truncates text, and returns an
empty result for empty input.

Calling a stage directly leaves the small Arrow batch settings on the session; `run` restores the
previous settings.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.exact_dedup import drop_exact_duplicates
from vitrine.llm.packing import assemble_sequences
from vitrine.llm.presets import pack_documents, plan_standard_mix
from vitrine.llm.quality import drop_low_quality, plan_cascade
from vitrine.llm.simhash import drop_near_duplicates
from vitrine.llm.texts import SMALL_BATCH_SETTINGS, prefer_small_batches
from vitrine.session import build_session, session_defaults
from vitrine.sources.dataset import read_table
from vitrine.storage.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule. Duplicate rows are all kept or all dropped."""
    prefer_small_batches(spark)
    return drop_low_quality(docs, plan_cascade(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id, even if that row is duplicated."""
    prefer_small_batches(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates and duplicate rows, keeping one row with the smallest id per cluster."""
    prefer_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the source weights, preserving its id."""
    return plan_standard_mix(docs).take(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row into sequences. Upsampled rows are packed once per copy."""
    prefer_small_batches(spark)
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on a dataset's documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark), session_defaults(spark, SMALL_BATCH_SETTINGS):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline on a dataset, and write its training sequences as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(spark or build_session(), args.input)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
