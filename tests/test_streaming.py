"""Test that streaming jobs match batch results regardless of batching, arrival order or crashes."""

import os
import random
import re
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests.samples import (
    START,
    csv_content,
    feed,
    make_product,
    random_feed,
    random_files,
    table,
    update,
)
from tests.support import assert_same_rows, collect_rows, settings
from vitrine.analytics.models import BRAND_RANKING, TOP_PRODUCTS
from vitrine.changes.current import CurrentCatalog
from vitrine.changes.feed import ACCEPTED, update_status
from vitrine.domain import FACTS
from vitrine.plans import folder
from vitrine.session import BATCH_BYTES
from vitrine.storage.warehouse import Warehouse
from vitrine.streaming import file_ingest
from vitrine.streaming.clean_updates import CleanUpdatesJob
from vitrine.streaming.feed_quality import FeedQualityJob
from vitrine.streaming.live_catalog import BrandStats, LiveCatalogJob, TopProducts
from vitrine.transform.star import summarize_brands

UPDATES = random_feed(random.Random(10), 400)


class StreamingEnv:
    """Test environment with a landing folder and a warehouse. Each job is built from their paths."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root / "warehouse"
        self.landing = root / "landing"
        self.landing.mkdir()

    def land(self, updates) -> None:
        file_index = len(list(self.landing.iterdir()))
        pq.write_table(
            table("product_updates", updates), self.landing / f"{file_index}.parquet"
        )

    def job(self, job_factory):
        return job_factory(str(self.landing), Warehouse(self.spark, str(self.root)))

    def run(self, job_factory):
        job = self.job(job_factory)
        job.catch_up()
        return job

    def run_in_waves(self, job_factory):
        """Land and process the updates in three batches, simulating a crash after the second."""
        for batch_index in range(3):
            self.land(UPDATES[batch_index::3])
            job = self.run(job_factory)
            if batch_index == 1:
                self.forget_last_commits()
        return job

    def forget_last_commits(self) -> None:
        """Delete each query's latest commit to simulate a crash between write and commit."""
        for commits_dir in self.root.glob("checkpoints/*/commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            latest_commit.unlink()
            latest_commit.with_name(f".{latest_commit.name}.crc").unlink()


@pytest.fixture
def site(spark, tmp_path):
    return StreamingEnv(spark, tmp_path)


def with_summaries(landing: str, warehouse: Warehouse) -> LiveCatalogJob:
    return LiveCatalogJob(
        landing, warehouse, [BrandStats(warehouse), TopProducts(warehouse)]
    )


def assert_summaries_are_current(job: LiveCatalogJob) -> None:
    products = job.catalog.products()
    brands = BrandStats(job.warehouse).read()
    top_products = TopProducts(job.warehouse).read()
    assert_same_rows(
        brands, BRAND_RANKING(summarize_brands(products)).select(brands.columns)
    )
    assert_same_rows(top_products, TOP_PRODUCTS(products).select(top_products.columns))


def test_each_update_is_stored_exactly_once(spark, site):
    actual = site.run_in_waves(CleanUpdatesJob).read()
    expected = feed(spark, UPDATES).select("update_id", update_status()).distinct()
    assert_same_rows(actual.select("update_id", "status"), expected)


def test_late_file_with_old_modification_time_is_processed(site):
    site.land([update(1, 0)])
    site.run(LiveCatalogJob)
    site.land([update(2, 0, name="late")])
    os.utime(site.landing / "1.parquet", (START.timestamp(), START.timestamp()))
    assert site.run(LiveCatalogJob).read().count() == 2


def test_hourly_metrics_include_late_and_duplicate_updates(spark, site):
    statuses = dict(
        collect_rows(feed(spark, UPDATES).select("update_id", update_status()))
    )
    hourly_counts, seen_ids = {}, set()
    for row in UPDATES:
        hour = (row["changed_at"] or row["received_at"]).replace(minute=0)
        counts = hourly_counts.setdefault(hour, Counter())
        if row["update_id"] in seen_ids:
            counts["again"] += 1
            continue
        seen_ids.add(row["update_id"])
        delay = row["received_at"] - (row["changed_at"] or row["received_at"])
        is_rejected = statuses[row["update_id"]] != ACCEPTED
        counts.update(all=1, bad=int(is_rejected), late=int(delay > timedelta(hours=1)))
    assert_same_rows(
        site.run_in_waves(FeedQualityJob).read().drop("statut"),
        [
            (hour, n["all"], n["again"], n["bad"], n["late"])
            for hour, n in hourly_counts.items()
        ],
    )


def test_catalog_and_summaries_match_single_batch_merge(spark, site, warehouse):
    job = site.run_in_waves(with_summaries)
    batch_catalog = CurrentCatalog(warehouse)
    batch_catalog.merge(feed(spark, UPDATES))
    assert_same_rows(job.catalog.products(), batch_catalog.products())
    assert_summaries_are_current(job)


def test_superseded_values_are_removed_from_summaries(spark, site):
    ranked = [update(n, 0, name=f"p{n}", rank=str(n / 2)) for n in range(8)]
    outliers = [
        update(8, 0, name="huge", price="1e300"),
        update(9, 0, brand="Gone", price="inf"),
    ]
    site.land(ranked + outliers)
    site.land([update(10, 1, name="challenger", rank="5")])
    repriced = update(11, 2, name="huge", price="1.015", rank="0")
    site.land([repriced, update(12, 2, "delete", brand="Gone")])
    site.land(
        [update(13, 3, "delete", name="p7"), update(14, 3, name="p6", label="Balm")]
    )
    with settings(spark, {BATCH_BYTES.key: 1}):
        job = site.run(with_summaries)
    assert_summaries_are_current(job)
    assert collect_rows(
        BrandStats(job.warehouse).read().select("marque", "nb_produits")
    ) == [("B", 9)]


def test_infinite_price_is_applied_and_retracted_without_rebuild(site, monkeypatch):
    site.land([update(1, 0), update(2, 0, name="q")])
    site.run(with_summaries)
    monkeypatch.setattr(BrandStats, "rebuild", lambda *_: 1 / 0)
    for update_id, price, expected_mean in (
        (3, "inf", float("inf")),
        (4, "20.01", 15.0),
    ):
        site.land([update(update_id, update_id, price=price)])
        brands = BrandStats(site.run(with_summaries).warehouse).read()
        assert collect_rows(brands.select("prix_moyen")) == [(expected_mean,)]


def test_deleting_top_product_reads_only_its_bucket(site, monkeypatch):
    site.land([update(n, 0, name=f"p{n}", rank=str(n / 100)) for n in range(400)])
    site.run(with_summaries)
    site.land([update(400, 1, "delete", name="p399")])
    original_parquet = DataFrameReader.parquet
    read_paths = []

    def spy_parquet(reader, *paths, **options):
        read_paths.extend(paths)
        return original_parquet(reader, *paths, **options)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", spy_parquet)
        job = site.run(with_summaries)
    assert (
        len(
            {
                re.sub(".*/", "", path)
                for path in read_paths
                if "current_products" in path
            }
        )
        == 1
    )
    assert_summaries_are_current(job)


def test_recovers_from_crash_between_table_writes(site, monkeypatch):
    site.land(UPDATES[::2])
    site.run(with_summaries)
    site.land(UPDATES[1::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TopProducts, "revise", lambda *_: 1 / 0)
        site.run(with_summaries)
    assert_summaries_are_current(site.run(with_summaries))


def test_summaries_are_rebuilt_after_missed_batch(site):
    for batch_index, job_factory in enumerate(
        [with_summaries, LiveCatalogJob, with_summaries]
    ):
        site.land(UPDATES[batch_index::3])
        job = site.run(job_factory)
    assert_summaries_are_current(job)


def test_running_job_processes_new_files_and_preserves_session_config(spark, site):
    original_conf = spark.conf.getAll
    job = site.job(CleanUpdatesJob)
    queries = job.start("0 seconds")
    try:
        for update_id in (1, 1, 2):
            feed(spark, [update(update_id, 0)]).write.parquet(
                str(site.landing), mode="append"
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert job.read().count() == 2
    assert spark.conf.getAll == original_conf


def test_file_ingest_matches_folder_refresh(site, warehouse):
    contents = [file["content"] or "" for file in random_files(random.Random(11), 12)]
    contents.append(
        csv_content([make_product(), make_product(brand="B "), make_product(dry="yes")])
    )
    for batch_index in range(3):
        for file_index, content in enumerate(contents[batch_index::3]):
            name = f"{'_' * (file_index == 2)}wave [{batch_index}] {file_index}%.csv"
            (site.landing / name).write_bytes(content.encode())
        job = site.run(file_ingest.FileIngestJob)
        site.forget_last_commits()

    folder.refresh_from_folder(str(site.landing), warehouse)
    assert_same_rows(job.read(), warehouse.read(FACTS))
    malformed = job.warehouse.table(file_ingest.MALFORMED_RECORDS).read()
    assert_same_rows(malformed, warehouse.read(folder.MALFORMED_RECORDS))
    rejected = job.warehouse.table(file_ingest.REJECTED_FILES).read()
    assert "" in contents
    assert_same_rows(rejected, warehouse.read(folder.REJECTED_FILES))
