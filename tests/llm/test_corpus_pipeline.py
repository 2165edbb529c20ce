from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, edge_case_rows, prose
from tests.llm.test_packing import assert_is_packed
from tests.llm.test_simhash import reference_components
from tests.support import collect_rows, settings
from vitrine.llm.texts import SMALL_BATCH_SETTINGS, prefer_small_batches

STAGES = dict(corpus_pipeline.STAGES)
(BATCH_LIMIT,) = SMALL_BATCH_SETTINGS


@pytest.fixture(autouse=True)
def default_batches_afterwards(spark):
    yield
    spark.conf.unset(BATCH_LIMIT)


def run_stage(name, docs):
    """Run a stage, assert that it preserves every column, and return the retained rows."""
    result_df = STAGES[name](docs.sparkSession, docs, "unused")
    assert result_df.dtypes == docs.dtypes
    rows = [tuple(row) for row in result_df.collect()]
    assert {row[3:] for row in rows} == {
        tuple(f"extra {name}" for name in CONFLICTING_COLUMN_NAMES)
    }
    assert {row[:3] for row in rows} <= set(edge_case_rows())
    return [row[:3] for row in rows]


def test_packed_output_reflects_every_stage(spark, tmp_path):
    valid_rows = [(i, prose(200, i), "ab"[i % 2]) for i in range(70)]
    rejected_rows = [
        (100, "too short", "a"),
        (101, "### ".join(prose(200, 101).split()), "a"),
        (-1, valid_rows[0][1], "a"),
        (102, valid_rows[2][1].replace(" ", "\n"), "a"),
    ]
    documents(spark, valid_rows + rejected_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert spark.conf.get(BATCH_LIMIT, None) is None
    assert packed_df.where("crc32(ids) != ids_crc32").isEmpty()
    manifest_df = packed_df.drop("ids")

    copy_counts = Counter(
        doc_id
        for (doc_id,) in collect_rows(manifest_df.where("piece = 0").select("doc_id"))
    )
    assert set(range(0, 70, 2)) <= copy_counts.keys() <= set(range(70))
    assert Counter(doc_id % 2 for doc_id in copy_counts.elements()) == {0: 50, 1: 20}
    assert_is_packed(
        manifest_df, [valid_rows[doc_id] for doc_id in copy_counts.elements()]
    )


def test_uses_small_batches_unless_session_sets_a_limit(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes():
        prefer_small_batches(spark)
        texts_df = spark.range(0, 1000, 1, 1).selectExpr("repeat('x', 10000) || id")
        return max(collect_rows(texts_df.mapInArrow(get_batch_sizes, "size bigint")))[0]

    with settings(spark, {BATCH_LIMIT: 32 << 20}):
        assert get_max_batch_bytes() > 8 << 20
    assert get_max_batch_bytes() < 2 << 20


def test_quality_stage_handles_edge_case_rows(odd_docs):
    id_counts = Counter(doc_id for doc_id, *_ in run_stage("quality_rules", odd_docs))
    assert id_counts == {7: 1, 8: 1, 9: 3, 10: 1, 11: 1, None: 2}


def test_exact_dedup_stage_keeps_one_row_per_text(odd_docs, either_size):
    deduped_rows = run_stage("exact_dedup", odd_docs.union(odd_docs))
    assert sorted(text or "" for _, text, _ in deduped_rows) == sorted(
        {text or "" for _, text, _ in edge_case_rows()}
    )


def test_simhash_dedup_stage_keeps_one_row_per_cluster(odd_docs):
    deduped_rows = run_stage("simhash_dedup", odd_docs)
    representatives = {
        row for row in reference_components(edge_case_rows()) if row[0] == row[2]
    }
    assert Counter(reference_components(deduped_rows)) == Counter(representatives)


def test_mixing_stage_samples_each_row_at_most_three_times(odd_docs):
    assert Counter(run_stage("source_mixing", odd_docs)) <= Counter(
        edge_case_rows() * 3
    )


def test_packing_stage_handles_edge_case_rows(spark, odd_docs):
    assert_is_packed(
        STAGES["best_fit_packing"](spark, odd_docs, "unused").drop("ids"),
        edge_case_rows(),
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_table(spark, no_docs, name):
    assert STAGES[name](spark, no_docs, "unused").isEmpty()


def test_cli_writes_empty_output_for_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.main(
        ["--input", str(tmp_path), "--output", f"{tmp_path}/out"], spark
    )
    sequences_df = spark.read.parquet(f"{tmp_path}/out")
    assert (
        sequences_df.columns == ["sequence_id", "length", "ids", "offsets"]
        and sequences_df.isEmpty()
    )
