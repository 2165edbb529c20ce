"""Test the refresh jobs end to end on a synthetic export where every row is an edge case."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.samples import csv_content, export, make_product
from tests.support import assert_same_rows, collect_rows
from vitrine.analytics.reports import summarize_warehouse
from vitrine.domain import BRANDS, CATEGORIES, FACTS, SKIN_FLAGS, STAGING
from vitrine.plans.folder import REJECTED_FILES, refresh_from_folder
from vitrine.plans.refresh import (
    LOAD_REPORT,
    MALFORMED_RECORDS,
    RefreshFailedError,
    load_star,
    refresh,
    refresh_from_csv,
)
from vitrine.plans.reopen import register_warehouse
from vitrine.plans.views import describe_views, publish_models
from vitrine.quality.checks import FAIL
from vitrine.storage.warehouse import LAYERS, TABLE_LAYERS, Warehouse, scratch_warehouse
from vitrine.transform.cleaning import MissingColumnsError
from vitrine.transform.star import build_star

EDGE_CASE_EXPORT = """\
Label,Brand,Name,Price,Rank,Ingredients,Combination,Dry,Normal,Oily,Sensitive
Cream,B,p1,14.5,4,"a,b,c",1,1,1,1,1
Cream,B,p1,14.5,4,"a,b,c",1,1,1,1,1
Cream,B ,p1,14.5,4,"a,b,c",1,1,1,1,1
Balm,A,p2,15,4.25,"a,",1,0,0,0,0
Balm,A,p3,30,4,,0,,0,yes,1
Cream,C,p4,40,0,"1,2-diol",0,0,0,0,0
Cream,C,p5,60,5,a,0,0,0,0,0
,D,p6,80,2.5,a,0,0,0,0,0
Balm,D, ,120,3,a,0,0,0,0,0
Cream,,p7,10,4,a,0,0,0,0,0
Cream,A,NA,10,4,a,0,0,0,0,0
Cream,A,p8,0,4,a,0,0,0,0,0
Cream,A,p9,$5,4,a,0,0,0,0,0
Cream,A,p10,10,5.5,a,0,0,0,0,0
Cream,A,p11,10,,a,0,0,0,0,0
Cream,A,too long,10,4,a,0,0,0,0,0,0
"""


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "products.csv"
    path.write_text(EDGE_CASE_EXPORT)
    with scratch_warehouse(spark) as warehouse:
        yield warehouse, refresh_from_csv(str(path), warehouse)


def test_summary_and_profile(refreshed):
    warehouse, report = refreshed
    assert collect_rows(report.summary()) == [(15, 8, 4, 3, 4, 5, 10, 10, True)]
    assert ("label", 1, 15, 11, 1, 6, "string") in collect_rows(
        report.reports["profile"]
    )
    assert collect_rows(warehouse.read(MALFORMED_RECORDS).select("record_no")) == [
        (16,)
    ]
    assert collect_rows(summarize_warehouse(warehouse.read(FACTS))) == [
        (8, 4, 3, 46.75, 3.34, 1.625)
    ]


def test_load_report_lists_cleaning_steps_and_column_profiles(refreshed):
    load_report = refreshed[0].report(LOAD_REPORT).read()
    steps = load_report.where("section = 'cleaning'")
    assert collect_rows(steps.select("item", "nb_removed", "nb_left")) == [
        ("raw", 0, 15),
        ("duplicate", 1, 14),
        ("missing_key", 2, 12),
        ("invalid_price", 2, 10),
        ("invalid_rank", 2, 8),
    ]
    columns = load_report.where("section = 'column' AND item_no IN (4, 5, 7, 8)")
    assert collect_rows(columns.select("item", "type_name", "nb_manquants")) == [
        ("Price", "string", 0),
        ("Rank", "double", 1),
        ("Combination", "bigint", 0),
        ("Dry", "double", 1),
    ]


def test_fact_rows(refreshed):
    assert_same_rows(
        refreshed[0].read(FACTS),
        [
            *[("p1", "B", "Cream", 14.5, 4.0, "budget", 0.8, 0, 3, 5)] * 2,
            ("p2", "A", "Balm", 15.0, 4.25, "milieu_de_gamme", 0.85, 0, 2, 1),
            ("p3", "A", "Balm", 30.0, 4.0, "milieu_de_gamme", 0.8, 0, 0, 1),
            ("p4", "C", "Cream", 40.0, 0.0, "premium", 0.0, 0, 2, 0),
            ("p5", "C", "Cream", 60.0, 5.0, "premium", 1.0, 0, 1, 0),
            ("p6", "D", "nan", 80.0, 2.5, "luxe", 0.5, 1, 1, 0),
            ("", "D", "Balm", 120.0, 3.0, "luxe", 0.6, 1, 1, 0),
        ],
    )


def test_surrogate_keys(refreshed):
    warehouse, _ = refreshed
    assert_same_rows(
        warehouse.read(BRANDS).select("marque", "marque_id"), zip("ABCD", range(1, 5))
    )
    assert_same_rows(
        warehouse.read(CATEGORIES), [("Cream", 1), ("Balm", 2), ("nan", 3)]
    )


def test_view_contents_and_sort_order(refreshed):
    warehouse, _ = refreshed
    assert collect_rows(warehouse.read("mart.analyse_marques")) == [
        ("A", 2, 22.5, 4.12, "milieu_de_gamme", 1, 1),
        ("B", 2, 14.5, 4.0, "budget", 2, 1),
        ("D", 2, 100.0, 2.75, "luxe", 3, 1),
        ("C", 2, 50.0, 2.5, "premium", 4, 1),
    ]
    assert collect_rows(warehouse.read("mart.analyse_categories")) == [
        ("Balm", 3, 55.0, 3.75, 15.0, 120.0, 1, 33.3),
        ("Cream", 4, 32.25, 3.25, 14.5, 60.0, 0, 0.0),
        ("nan", 1, 80.0, 2.5, 80.0, 80.0, 1, 100.0),
    ]
    top_products = warehouse.read("mart.top_produits_par_categorie")
    assert [row[1] for row in collect_rows(top_products)] == [
        "p2",
        "p3",
        "",
        "p5",
        "p1",
        "p1",
        "p4",
        "p6",
    ]
    assert [
        (row[0], row[-1])
        for row in collect_rows(warehouse.read("mart.matrice_prix_score"))
    ] == [
        ("p5", "premium_justifie"),
        *[(name, "bonne_affaire") for name in ("p2", "p1", "p1")],
        ("p3", "standard"),
        ("", "standard"),
        ("p6", "surpaye"),
        ("p4", "standard"),
    ]


def test_reports_are_saved_and_sorted(refreshed):
    warehouse, report = refreshed
    assert collect_rows(report.reports["segments"]) == [
        ("budget", 2, 14.5, 4.0),
        ("milieu_de_gamme", 2, 22.5, 4.13),
        ("premium", 2, 50.0, 2.5),
        ("luxe", 2, 100.0, 2.75),
    ]
    assert [row[0] for row in collect_rows(report.reports["top_brands"])] == list(
        "ABDC"
    )
    categories = [row[:2] for row in collect_rows(report.reports["categories"])]
    assert categories == [(1, "Balm"), (2, "Cream"), (3, "nan")]
    assert warehouse.report("quality").read().count() == 10


def is_untouched(warehouse: Warehouse) -> bool:
    has_layer = warehouse.spark.catalog.databaseExists(f"{warehouse.prefix}staging")
    return not has_layer and not Path(urlparse(warehouse.root).path).exists()


def test_missing_input_fails_before_any_write(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh_from_csv(str(tmp_path / "absent.csv"), warehouse)
    assert is_untouched(warehouse)


@pytest.mark.parametrize("content", ["Name,Brand,price\np,B,10\n", ""])
def test_missing_columns_are_reported_before_any_write(warehouse, tmp_path, content):
    (tmp_path / "export.csv").write_text(content)
    with pytest.raises(MissingColumnsError, match="price, rank"):
        refresh_from_csv(str(tmp_path), warehouse)
    assert is_untouched(warehouse)


def test_failed_check_fails_refresh_after_loading(spark, warehouse):
    with pytest.raises(RefreshFailedError, match="not_empty") as exc_info:
        refresh(export(spark, make_product(price="free")), warehouse)
    report = exc_info.value.report
    assert [result.number for result in report.quality.having(FAIL)] == [10]
    assert collect_rows(report.summary()) == [(1, 0, 0, 0, 4, 5, 10, 9, False)]
    assert warehouse.report(LOAD_REPORT).read().count() == 16


def test_extra_columns_affect_deduplication_and_are_stored_only_in_staging(
    warehouse, tmp_path
):
    fields = ["name", "brand", "price", "rank", "dry", "Sku"]
    records = [make_product(dry=1, Sku=sku) for sku in "112"]
    (tmp_path / "export.csv").write_text(csv_content(records, fields))
    refresh_from_csv(str(tmp_path), warehouse)
    assert_same_rows(warehouse.read(STAGING).select("extra_sku"), ["1", "2"])
    assert_same_rows(
        warehouse.read(FACTS), [("p", "B", 10.0, 4.0, "budget", 0.8, 0, 1)] * 2
    )
    assert collect_rows(summarize_warehouse(warehouse.read(FACTS))) == [
        (2, 1, 0, 10.0, 4.0, None)
    ]


def test_export_without_labels_leaves_no_stale_data(spark, warehouse):
    raw = export(spark, make_product())
    refresh(raw, warehouse)
    report = refresh(raw.drop("row_id", "label", *SKIN_FLAGS), warehouse)
    views = collect_rows(describe_views(warehouse, report.views))
    published = [row for row in views if row[1] != "failed"]
    assert published == [("mart.analyse_marques", "published", 1)]
    assert warehouse.report("categories").read().isEmpty()
    assert not spark.catalog.tableExists(warehouse.sql_name("mart.analyse_categories"))
    assert warehouse.read(CATEGORIES).isEmpty()


def test_restart_after_crash_matches_uninterrupted_refresh(
    spark, warehouse, monkeypatch
):
    refresh(export(spark, make_product(brand="old", label="old")), warehouse)
    raw = export(spark, make_product(brand="X"), make_product(brand="Y", label="Balm"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("vitrine.transform.star.build_facts", lambda staging: 1 / 0)
        refresh(raw, warehouse)
    assert (warehouse.read(STAGING).count(), warehouse.read(FACTS).count()) == (2, 1)

    refresh(raw, Warehouse(spark, warehouse.root, warehouse.prefix))
    expected = build_star(raw)
    assert expected.keys() == TABLE_LAYERS.keys()
    for name, expected_df in expected.items():
        assert_same_rows(warehouse.read(name), expected_df)


def test_views_reflect_reload_and_are_restored_in_new_catalog(spark, warehouse):
    load_star(export(spark, make_product()), warehouse)
    assert publish_models(warehouse) == publish_models(warehouse)
    assert warehouse.read("mart.analyse_marques").count() == 1
    load_star(
        export(spark, make_product(brand="X"), make_product(brand="Y")), warehouse
    )
    assert warehouse.read("mart.analyse_marques").count() == 2

    for layer in LAYERS:
        spark.sql(f"DROP DATABASE {warehouse.prefix}{layer} CASCADE")
    register_warehouse(warehouse)
    assert warehouse.read("mart.analyse_marques").count() == 2


def test_folder_refresh_reports_status_of_every_file(warehouse, tmp_path):
    loadable_csv = (
        csv_content([make_product(), make_product(name="q"), make_product(price="0")])
        + "," * 11
    )
    contents = {
        "1": loadable_csv,
        "2": loadable_csv,
        "3": "",
        "4": csv_content([make_product()], ["name", "brand"]),
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    file_report = refresh_from_folder(str(tmp_path), warehouse)
    assert collect_rows(file_report.orderBy("file").drop("file")) == [
        ("loaded", 4, 1, 2),
        ("loaded", 4, 1, 0),
        ("rejected", 0, 0, 0),
        ("rejected", 0, 0, 0),
    ]
    row_counts = [
        warehouse.read(name).count()
        for name in (FACTS, MALFORMED_RECORDS, REJECTED_FILES)
    ]
    assert row_counts == [2, 2, 2]
