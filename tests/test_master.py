"""Tests for the product master and its cross-reference table."""

import random

from tests.samples import export, make_product
from tests.support import assert_same_rows, collect_with_shuffle_bytes, settings
from vitrine.plans.master import CROSS_REFERENCE, consolidate_exports


def test_fills_missing_values_and_maps_every_row_to_its_master_record(spark, warehouse):
    old_df = export(
        spark,
        make_product(name="DEW  gel", label="Balm", dry=1, price="8"),
        make_product(name=""),
    )
    new_df = export(
        spark, make_product(name=" "), make_product(name="Dew Gel", label=None, dry=2)
    )
    consolidate_exports({"stale": old_df}, warehouse)
    master_df = consolidate_exports(
        {"old": old_df, "new": new_df.drop("ingredients")}, warehouse
    )
    assert_same_rows(
        master_df.select(
            "source", "name", "price", "label", "ingredients", "dry", "nb_sources"
        ),
        [
            ("new", "Dew Gel", 10.0, "Balm", "a, b", 1, 2),
            ("new", "", 10.0, "Cream", None, 0, 1),
            ("old", "", 10.0, "Cream", "a, b", 0, 1),
        ],
    )
    assert_same_rows(
        warehouse.read(CROSS_REFERENCE),
        [
            ("old", 1, "new", 2),
            ("old", 2, "old", 2),
            ("new", 1, "new", 1),
            ("new", 2, "new", 2),
        ],
    )


def test_shuffles_long_strings_once_and_deduplicates_rows(spark, warehouse):
    # Use random hex digits as ingredient lists so the shuffle data does not compress.
    rng = random.Random(1)
    texts = [rng.randbytes(2000).hex() for _ in range(500)]
    records = [
        make_product(name=f"n{n}" * (n % 2), ingredients=text)
        for n, text in enumerate(texts)
    ]
    exports = {"only": export(spark, *records, *records[:10])}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        master_rows, shuffle_bytes = collect_with_shuffle_bytes(
            spark,
            lambda: consolidate_exports(exports, warehouse)[
                "row_id", "ingredients", "nb_rows"
            ],
        )
    assert sorted(master_rows) == [
        (n, text, 1) for n, text in enumerate(texts, start=1)
    ]
    assert_same_rows(
        warehouse.read(CROSS_REFERENCE), [("only", n) * 2 for n in range(1, 501)]
    )
    assert shuffle_bytes < 1.5 * sum(map(len, texts))
