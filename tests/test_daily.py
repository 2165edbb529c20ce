"""Tests for the daily load: backfills, reruns, failure recovery and late-arriving files."""

from datetime import timedelta

import pytest

from tests.samples import START, csv_content, make_product, table
from tests.support import assert_same_rows, collect_rows
from vitrine.plans.daily import (
    DAILY_FACTS,
    MALFORMED_RECORDS,
    REJECTED_FILES,
    RUN_LOG,
    DailyLoad,
    run_date_table,
)

DAYS = [START.date() + timedelta(days=offset) for offset in range(3)]
DELIVERIES = [
    (0, csv_content([make_product(name="a"), make_product(name="b")])),
    (
        1,
        csv_content([make_product(name="b"), make_product(name="c", brand="New")])
        + "," * 11,
    ),
    (1, "Name,Brand\nno,price\n"),
    (2, csv_content([make_product(name="c", brand="New"), make_product(name="d")])),
]
EXPECTED_RUNS = [
    (DAYS[0], 1, 0, 2, 2, 1, 2),
    (DAYS[1], 2, 1, 3, 1, 1, 3),
    (DAYS[2], 1, 0, 2, 1, 0, 4),
]


def make_daily_load(warehouse, deliveries) -> DailyLoad:
    files = [
        {
            "file_id": -i,
            "received_at": START + timedelta(days=day, hours=23),
            "content": content,
        }
        for i, (day, content) in enumerate(deliveries)
    ]
    return DailyLoad(
        warehouse.spark.createDataFrame(table("catalog_files", files)), warehouse
    )


def test_run_backfills_missed_dates_and_rerun_overwrites_only_its_partition(warehouse):
    load = make_daily_load(warehouse, DELIVERIES)
    facts = run_date_table(warehouse, DAILY_FACTS)
    assert_same_rows(load.run(DAYS[2]), EXPECTED_RUNS)
    files_before = set(facts.read().inputFiles())
    assert_same_rows(load.catch_up(), EXPECTED_RUNS)
    assert set(facts.read().inputFiles()) == files_before

    assert_same_rows(load.run(DAYS[1]), EXPECTED_RUNS)
    assert set(facts.read().inputFiles()) - files_before == set(
        facts.read([DAYS[1]]).inputFiles()
    )
    for table_name, file_id in ((MALFORMED_RECORDS, -1), (REJECTED_FILES, -2)):
        quarantined_df = (
            run_date_table(warehouse, table_name).read().select("run_date", "file_id")
        )
        assert collect_rows(quarantined_df) == [(DAYS[1], file_id)]


def test_run_date_stays_pending_until_logged(warehouse, monkeypatch):
    load = make_daily_load(warehouse, DELIVERIES)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "store", lambda *_: 1 / 0)
        load.catch_up(DAYS[1])
    assert not warehouse.table(RUN_LOG).exists()
    assert_same_rows(load.catch_up(), EXPECTED_RUNS)


def test_late_arriving_file_moves_records_to_earlier_run_date(warehouse):
    make_daily_load(warehouse, DELIVERIES).catch_up()
    make_daily_load(
        warehouse, [*DELIVERIES, (1, csv_content([make_product(name="d")]))]
    ).catch_up()
    facts_df = run_date_table(warehouse, DAILY_FACTS).read().select("name", "run_date")
    assert_same_rows(facts_df, zip("abcd", [DAYS[0], DAYS[0], DAYS[1], DAYS[1]]))
