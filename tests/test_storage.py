"""Test stored tables, the warehouse and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows, collect_rows, settings
from vitrine.session import create_small_dataframe
from vitrine.storage.partitioned import KeyedTable, PartitionedTable
from vitrine.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from vitrine.storage.tables import StoredTable
from vitrine.storage.warehouse import TableExistsError, route


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.store("t", spark.range(3))
    with pytest.raises(SparkRuntimeException):
        warehouse.store(
            "t", spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    assert warehouse.read("t").count() == warehouse.table("t").read().count() == 3
    assert warehouse.store("t", spark.range(5)).count() == 5


def test_uncommitted_folder_is_ignored_and_nothing_is_deleted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    table.replace(spark.range(7))
    (local(table.latest_folder()) / "_SUCCESS").unlink()
    assert table.read().count() == 3
    table.replace(table.read().where("id > 0"))
    assert table.read().count() == 2
    assert [local(folder).is_dir() for folder in table.superseded_folders()] == [
        True,
        True,
    ]


def test_batch_replay_is_idempotent(spark, tmp_path):
    for batch_id in ("a-0", "a-1", "a-1", "b-0"):
        StoredTable(spark, str(tmp_path)).add(spark.range(2), batch_id)
    assert StoredTable(spark, str(tmp_path)).read().count() == 6


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "absent")).read()


def test_keyed_table_upserts_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], compact_after=2)
    expected = {}
    for step in range(8):
        updates = {key: step for key in (0, step, step // 2)}
        table.add(create_small_dataframe(spark, updates.items(), "k int, v int"))
        expected |= updates
        assert_same_rows(table.read(), expected.items())
    assert table.superseded_folders()
    assert_same_rows(
        table.lookup(create_small_dataframe(spark, [(2,), (2,), (99,)], "k int")),
        [(2, 5)],
    )


def test_hot_key_compaction_rewrites_only_its_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    table.replace(spark.range(1000).selectExpr("id", "0 AS v"))
    initial_files = set(table.read().inputFiles())
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        for value in (1, 2):
            table.add(spark.range(1).selectExpr("id", f"{value} AS v"), f"b-{value}")
    assert (
        len(initial_files) == 8
        and len(initial_files - set(table.read().inputFiles())) == 1
    )
    assert len(table.lookup(spark.range(1)).inputFiles()) == 1
    assert_same_rows(table.read().groupBy("v").count(), [(0, 999), (2, 1)])
    assert (table.batch(), collect_rows(table.latest_rows())) == ("b-2", [(0, 2)])


def test_full_compaction_supersedes_earlier_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    for value in range(3):
        table.add(spark.range(200).selectExpr("id", f"{value} AS v"), f"b-{value}")
    assert table.superseded_folders()[0].endswith("b-0")
    assert table.batch(writes_ago=1) == "b-1"
    assert collect_rows(table.read().groupBy("v").count()) == [(2, 200)]


def test_replace_partitions_overwrites_listed_partitions_even_without_new_rows(
    spark, warehouse
):
    table = PartitionedTable(spark, warehouse.path("t"), "day")
    table.replace_partitions(
        spark.range(6).selectExpr("id", "id % 3 AS day"), [0, 1, 2]
    )
    table.replace_partitions(spark.range(9, 10).selectExpr("id", "0L AS day"), [0, 1])
    assert_same_rows(table.read(), [(9, 0), (2, 2), (5, 2)])
    assert table.read([1]).isEmpty()
    assert [folder[-2:] for folder in warehouse.superseded_folders()] == ["=0", "=1"]


def test_tables_are_routed_to_their_layers(spark, warehouse):
    sizes = {
        "stg_produits": 1,
        "dim_marques": 2,
        "fait_produits": 0,
        "other": 4,
        "mart.x": 5,
    }
    counts = warehouse.load({name: spark.range(size) for name, size in sizes.items()})
    layers = ["staging", "dimensions", "mart", "staging", "mart"]
    assert_same_rows(counts.drop("table_name"), zip(layers, sizes.values()))


@pytest.mark.parametrize("name", ["", "../x", "a b", "raw.x", "mart.x.y", "x; DROP"])
def test_invalid_table_names_are_rejected(name):
    with pytest.raises(ValueError, match="table name"):
        route(name)


def test_create_only_raises_even_if_existing_table_is_empty(spark, warehouse):
    warehouse.store("t", spark.range(0), replace=False)
    with pytest.raises(TableExistsError):
        warehouse.store("t", spark.range(3), replace=False)
    assert warehouse.read("t").count() == 0


def test_overwrite_can_change_schema(spark, warehouse):
    warehouse.store("t", spark.range(2))
    warehouse.store("t", spark.range(1).selectExpr("'x' AS text"))
    assert collect_rows(warehouse.read("t")) == [("x",)]


def test_table_not_owned_by_warehouse_is_not_overwritten(spark, warehouse):
    warehouse.create_layers()
    spark.range(2).write.saveAsTable(warehouse.sql_name("t"))
    with pytest.raises(TableExistsError, match="prefix"):
        warehouse.store("t", spark.range(5))
    assert warehouse.read("t").count() == 2


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get(
        CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
    )
    unscoped_file = local(materialize(spark.range(1)).inputFiles()[0])
    with scratch_scope(spark):
        scoped_file = local(materialize(spark.range(1)).inputFiles()[0])
        assert scoped_file.is_relative_to(local(checkpoint_dir))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
