"""Tests for spelling correction and malformed number repair, using synthetic dirty data."""

import random

import pytest

from tests.samples import export, make_product, write_dataset
from tests.support import assert_same_rows, collect_rows
from vitrine.analytics.queries import corrected_category_stats
from vitrine.session import create_small_dataframe
from vitrine.transform.cleaning import clean
from vitrine.transform.corrections import apply_corrections, find_corrections
from vitrine.transform.queries import find_brand_corrections, find_category_corrections
from vitrine.transform.repairs import find_repairable, repair_numbers


@pytest.fixture
def brands(spark):
    def make_brands_df(counts: dict):
        rows = [(brand,) for brand, count in counts.items() for _ in range(count)]
        return create_small_dataframe(spark, rows, "brand string")

    return make_brands_df


def test_classifies_corrections_by_kind(brands, either_size):
    canonical = {"Velvet & Co": 40, "Studio 54": 40, "Oak": 40, "Norda": 6}
    variants = {"VELVET  co.": 3, "V\xe9lvet & Co": 1, "Velevt & Co": 2, "velevt co": 1}
    unchanged = {
        "Studio 55": 1,
        "Oat": 1,
        "Norde": 4,
        "": 9,
        "--": 1,
        "\N{HERB}": 1,
        None: 2,
    }
    assert_same_rows(
        find_corrections(brands(canonical | variants | unchanged), "brand"),
        [
            ("VELVET  co.", 3, "Velvet & Co", "respelt"),
            ("V\xe9lvet & Co", 1, "Velvet & Co", "respelt"),
            ("Velevt & Co", 2, "Velvet & Co", "misspelt"),
            ("velevt co", 1, "Velvet & Co", "misspelt"),
        ],
    )


def test_corrections_are_not_chained(brands):
    corrections_df = find_corrections(
        brands({"Marigold": 50, "Marigod": 10, "Mrigod": 1}), "brand"
    )
    assert collect_rows(corrections_df) == [("Marigod", 10, "Marigold", "misspelt")]


def test_values_two_edits_apart_are_not_merged(brands):
    counts = {"Lora": 40, "Oral": 1, "Nivea": 40, "Ivera": 1, "Velvet": 40, "Velevt": 1}
    assert collect_rows(find_corrections(brands(counts), "brand")) == [
        ("Velevt", 1, "Velvet", "misspelt")
    ]


def test_each_query_corrects_its_target_column(spark, tmp_path):
    records = [
        make_product(name=str(n), label="Serum", brand="Norda") for n in range(6)
    ]
    records += [
        make_product(label="Serun", brand="Nordaa", price="80"),
        make_product(label="Balm"),
    ]
    rows = [{"row_id": row_id, **record} for row_id, record in enumerate(records)]
    data_dir = write_dataset(tmp_path, {"raw_products": rows})
    assert collect_rows(find_category_corrections(spark, data_dir)) == [
        ("Serun", 1, "Serum", "misspelt")
    ]
    assert collect_rows(find_brand_corrections(spark, data_dir)) == [
        ("Nordaa", 1, "Norda", "misspelt")
    ]
    assert collect_rows(corrected_category_stats(spark, data_dir)) == [
        ("Balm", 1, 10.0, 4.0, 10.0, 10.0, 0, 0.0),
        ("Serum", 7, 20.0, 4.0, 10.0, 80.0, 1, 14.3),
    ]


def test_corrects_injected_typos_without_dropping_rows(brands, either_size):
    rng = random.Random(13)
    names = ["".join(rng.choices("abcdefghijklmnop", k=10)) for _ in range(200)]
    counts = dict.fromkeys(names, 10) | {names[0]: 1200, None: 3}
    typos = [
        name[:4] + rng.choice(["", "z", name[4] + "z"]) + name[5:] for name in names
    ]
    brands_df = brands(counts | dict.fromkeys(typos, 1))
    corrected_df = apply_corrections(
        brands_df, "brand", find_corrections(brands_df, "brand")
    )
    expected = [(brand, count + (brand is not None)) for brand, count in counts.items()]
    assert_same_rows(corrected_df.groupBy("brand").count(), expected)


def test_repairs_only_unambiguous_numbers(spark):
    prices = {
        "$25": 25,
        "12,50 €": 12.5,
        "1 200,5": 1200.5,
        "1_000": 1000,
        "２４": 24,
        "\xa07": 7,
    }
    ranks = {"4,5": 4.5, "3.5 / 5": 3.5}
    unrepairable = [
        make_product(price=text)
        for text in ("1,200", "10-20", "12d", "$0", "1 2000", "$")
    ]
    unrepairable += [make_product(rank=text) for text in ("8/10", "6/5", "$4", None)]
    raw_df = export(
        spark,
        *(make_product(price=text) for text in prices),
        *(make_product(rank=text) for text in ranks),
        *unrepairable,
        make_product(),
    )
    expected = [(float(price), 4.0) for price in prices.values()]
    expected += [(10.0, rank) for rank in ranks.values()]
    assert_same_rows(find_repairable(raw_df).select("price", "rank"), expected)
    assert_same_rows(
        clean(repair_numbers(raw_df)).select("price", "rank"), [*expected, (10.0, 4.0)]
    )
