"""Test merges, key upserts, price history and relistings. All misspellings are synthetic."""

import random
from datetime import timedelta

from tests.samples import START, export, feed, make_product, random_feed, update
from tests.support import assert_same_rows
from vitrine.changes.current import CurrentCatalog
from vitrine.changes.exports import diff_exports
from vitrine.changes.history import build_price_history
from vitrine.plans.incremental import upsert_brand_keys
from vitrine.session import create_small_dataframe
from vitrine.sources.dataset import read_table
from vitrine.storage.warehouse import Warehouse


def test_merge_inserts_updates_and_deletes(spark, warehouse):
    catalog = CurrentCatalog(warehouse)
    initial_records = [
        make_product(name=name) for name in ("kept", "repriced", "deleted")
    ]
    catalog.start_from(
        export(spark, *initial_records, make_product(name="kept ", price="99"))
    )
    changes = [
        update(1, 5, name="repriced", price="20"),
        update(2, 5, "delete", name="deleted"),
    ]
    catalog.merge(feed(spark, [*changes, update(3, 5, name="new")]))
    expected = [("kept", 10.0, None), ("repriced", 20.0, 1), ("new", 10.0, 3)]
    assert_same_rows(catalog.products().select("name", "price", "update_id"), expected)

    stale_changes = [update(8, 4, name="deleted"), update(9, 4, "delete", name="new")]
    assert catalog.merge(feed(spark, changes + stale_changes)).isEmpty()
    assert_same_rows(catalog.products().select("name", "price", "update_id"), expected)


def test_incremental_merges_match_single_batch_merge(spark, warehouse, tmp_path):
    updates = random_feed(random.Random(8), 300)
    batch_catalog = CurrentCatalog(warehouse)
    incremental_catalog = CurrentCatalog(Warehouse(spark, str(tmp_path)))
    batch_catalog.merge(feed(spark, updates))
    for offset in range(4):
        incremental_catalog.merge(feed(spark, updates[offset::4]))
    assert_same_rows(incremental_catalog.products(), batch_catalog.products())


def test_brand_keys_are_never_changed_or_reused(spark, warehouse):
    existing_keys_df = create_small_dataframe(
        spark, [("A", 3), ("A", 9), ("B", 5)], "marque string, marque_id bigint"
    )

    def upsert(*brands: str):
        raw_df = export(spark, *(make_product(brand=brand) for brand in brands))
        return upsert_brand_keys(raw_df, warehouse, existing_keys_df).drop(
            "nb_produits"
        )

    assert_same_rows(upsert("A"), [("A", 3, "kept"), ("B", 5, "retired")])
    expected = [
        ("A", 3, "retired"),
        ("B", 5, "kept"),
        ("C", 10, "new"),
        ("D", 11, "new"),
    ]
    assert_same_rows(upsert("D", "C", "B"), expected)
    assert_same_rows(
        upsert("D", "C", "B").drop("status"), [row[:2] for row in expected]
    )


def test_price_periods_span_multiple_time_slices(spark, either_size):
    prices = (
        [None] * 30
        + ["10"] * 90
        + ["10.0"] * 30
        + [None] * 60
        + ["10", "12"]
        + ["10"] * 61
    )
    updates = [
        update(n, n, "upsert" if price else "delete", price=price)
        for n, price in enumerate(prices)
    ]
    expected = [(30, 150, 10.0), (210, 211, 10.0), (211, 212, 12.0), (212, None, 10.0)]
    assert_same_rows(
        build_price_history(feed(spark, updates)).drop("brand", "name"),
        [
            (
                START + timedelta(minutes=start),
                end and START + timedelta(minutes=end),
                price,
            )
            for start, end, price in expected
        ],
    )
