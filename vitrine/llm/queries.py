"""Predefined queries that apply each corpus operator to a full dataset table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.exact_dedup import find_exact_duplicates
from vitrine.llm.html_extraction import extract_main_text
from vitrine.llm.lm_scoring import train_language_model
from vitrine.llm.pii import standard_detector
from vitrine.llm.pii_candidates import KINDS
from vitrine.llm.presets import pack_documents, plan_standard_mix
from vitrine.llm.quality import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    evaluate_quality,
    plan_cascade,
)
from vitrine.llm.simhash import find_near_duplicates
from vitrine.llm.substring_dedup import remove_duplicate_spans
from vitrine.llm.toxicity import score_toxicity, train_toxicity_model
from vitrine.sources.dataset import read_table


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, length/repetition failure flag and `kept` flag."""
    docs = read_table(spark, data_dir, "documents")
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    evaluated = evaluate_quality(docs, plan_cascade(docs), report=signals)
    return evaluated.select(
        "doc_id", *signals, F.expr(base_failed).alias("base_failed"), "kept"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents and flag the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "identity"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return clusters.select("doc_id", hex_fingerprint, "component_id", "kept")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus and score each document's pseudo-likelihood."""
    docs = read_table(spark, data_dir, "documents")
    return train_language_model(docs).score(docs)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked `is_certain`."""

    def format_spans_sql(spans_col: str) -> str:
        by_kind = " || ".join(
            f"filter({spans_col}, s -> s.kind = '{kind}')" for kind in KINDS
        )
        return f"array_join(transform({by_kind}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    detected = standard_detector(spark).find(read_table(spark, data_dir, "documents"))
    return detected.withColumn(
        "certain", F.expr("filter(spans, s -> s.is_certain)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(certain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans_sql('certain')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long spans found in earlier documents; return word counts and a kept-text digest."""
    deduplicated = remove_duplicate_spans(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = "crc32(string(doc_id)) % 5 = 0"
    scores = score_toxicity(
        docs, train_toxicity_model(docs, labels.where(f"NOT {held_out}"))
    )
    return scores.selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "worst_window",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).ledger()
