"""Register warehouse tables and views in a new session when there is no persistent metastore."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame

from vitrine.changes.current import CURRENT_PRODUCTS, CurrentCatalog
from vitrine.domain import STAGING
from vitrine.plans import daily
from vitrine.plans.views import publish_models
from vitrine.storage import files
from vitrine.storage.warehouse import Warehouse, route
from vitrine.streaming import clean_updates, feed_quality, file_ingest, live_catalog


def register_warehouse(warehouse: Warehouse) -> None:
    """Register all warehouse tables and views with Spark SQL.

    Fully refreshed tables keep their `layer.table` names. Incrementally updated tables are
    registered as temporary views of their current contents, under the unqualified table name.
    """
    readers = _incremental_table_readers(warehouse)
    attached = warehouse.attach(
        name for name in warehouse.table_names() if name not in readers
    )
    if route(STAGING) in map(route, attached):
        publish_models(warehouse)
    for name, read in readers.items():
        with suppress(FileNotFoundError):
            read().createOrReplaceTempView(warehouse.prefix + route(name)[1])


def _incremental_table_readers(
    warehouse: Warehouse,
) -> dict[str, Callable[[], DataFrame]]:
    readers = {
        CURRENT_PRODUCTS: CurrentCatalog(warehouse).products,
        live_catalog.LIVE_BRANDS: live_catalog.BrandStats(warehouse).read,
        live_catalog.LIVE_TOP_PRODUCTS: live_catalog.TopProducts(warehouse).read,
        feed_quality.FEED_QUALITY: feed_quality.get_hourly_table(warehouse).read,
        file_ingest.INGESTED_FACTS: partial(
            _read_sink, warehouse, file_ingest.INGESTED_FACTS
        ),
    }
    for name in (
        file_ingest.REJECTED_FILES,
        file_ingest.MALFORMED_RECORDS,
        clean_updates.ACCEPTED_UPDATES,
        clean_updates.QUARANTINED_UPDATES,
    ):
        readers[name] = warehouse.table(name).read
    for name in (daily.DAILY_FACTS, daily.REJECTED_FILES, daily.MALFORMED_RECORDS):
        readers[name] = daily.run_date_table(warehouse, name).read
    return readers


def _read_sink(warehouse: Warehouse, name: str) -> DataFrame:
    path = warehouse.path(name)
    if not files.list_names(warehouse.spark, f"{path}/_spark_metadata"):
        raise FileNotFoundError(f"no batch is stored at {path}")
    return warehouse.spark.read.parquet(path)
