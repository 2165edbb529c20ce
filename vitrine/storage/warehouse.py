"""The three-layer warehouse: Parquet tables under one root, registered in the Spark catalog."""

import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.domain import BRANDS, CATEGORIES, FACTS, STAGING
from vitrine.functions.text import sql_text
from vitrine.session import map_concurrently
from vitrine.storage import files
from vitrine.storage.partitioned import LAYOUT_FILE, PartitionedTable
from vitrine.storage.scratch import new_scratch_path
from vitrine.storage.tables import StoredTable

log = logging.getLogger(__name__)

LAYERS = ("staging", "dimensions", "mart")
DEFAULT_LAYER = "staging"
TABLE_LAYERS = {
    STAGING: "staging",
    BRANDS: "dimensions",
    CATEGORIES: "dimensions",
    FACTS: "mart",
}

_REPORTS = "reports"
_IDENTIFIER = re.compile(r"[a-z][a-z0-9_]*")


class TableExistsError(RuntimeError):
    """Raised when a load targets an existing table that it is not allowed to overwrite."""


def route(name: str) -> tuple[str, str]:
    """Resolve `layer.table` or an unqualified table name to a `(layer, table)` pair."""
    layer, _, table = name.rpartition(".")
    layer = layer or TABLE_LAYERS.get(table, DEFAULT_LAYER)
    if layer not in LAYERS or not _IDENTIFIER.fullmatch(table):
        raise ValueError(f"not a warehouse table name: {name!r}")
    return layer, table


class Warehouse:
    """Tables stored at `<root>/<layer>/<table>` and registered as `<prefix><layer>.<table>`.

    The files are the only state. Opening a warehouse writes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if prefix and not _IDENTIFIER.fullmatch(prefix):
            raise ValueError(f"not a database prefix: {prefix!r}")
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return "/".join([self.root, *route(name)])

    def sql_name(self, name: str) -> str:
        """Return the qualified name of a table or view in the Spark catalog."""
        return self.prefix + ".".join(route(name))

    def table(self, name: str) -> StoredTable:
        """Return a storage handle for a table, which may not exist yet."""
        return StoredTable(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view through the Spark catalog."""
        return self.spark.table(self.sql_name(name))

    def create_layers(self, layers: Iterable[str] = LAYERS) -> None:
        """Create the database for each layer if it does not exist."""
        for layer in layers:
            # Dropping a database deletes the files in its location, so keep table data elsewhere.
            location = sql_text(f"{self.root}/_databases/{layer}")
            database = self.prefix + layer
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )

    def store(self, name: str, df: DataFrame, *, replace: bool = True) -> DataFrame:
        """Create or overwrite a table with `df`, register it and return the stored data.

        Readers see the previous version until the write completes. If `replace` is false and the
        table exists, raise `TableExistsError` and leave it unchanged.
        """
        table = self.table(name)
        if not replace and table.exists():
            raise TableExistsError(f"{self.sql_name(name)} already exists")
        self._refuse_foreign_table(name)
        table.replace(df)
        self._register(name, table)
        return table.read()

    def load(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Overwrite the given tables, each in its layer, and return their `row_counts`."""
        self.create_layers()
        map_concurrently(
            self.spark, lambda name: self.store(name, tables[name]), tables
        )
        return self.row_counts(tables)

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return the `layer`, `table_name` and row count (`nb_lignes`) of each table or view."""
        count_dfs = []
        for name in names:
            layer, table = route(name)
            labels = F.lit(layer).alias("layer"), F.lit(table).alias("table_name")
            count_dfs.append(
                self.read(name).select(*labels, F.count("*").alias("nb_lignes"))
            )
        return reduce(DataFrame.unionByName, count_dfs)

    def table_names(self) -> list[str]:
        """Return `layer.table` for every table that has a folder."""
        return [
            f"{layer}.{name}"
            for layer in LAYERS
            for name in files.list_names(self.spark, f"{self.root}/{layer}")
            if _IDENTIFIER.fullmatch(name)
        ]

    def attach(self, names: Iterable[str]) -> list[str]:
        """Register previously stored tables in the session catalog and return the names found."""
        existing_names = [name for name in names if self.table(name).exists()]
        for name in existing_names:
            self._refuse_foreign_table(name)
            self._register(name, self.table(name))
        return existing_names

    def publish_view(self, name: str, query: str) -> bool:
        """Create or replace a view. If analysis fails, log it, drop the view and return False."""
        self.create_layers([route(name)[0]])
        view = self.sql_name(name)
        try:
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        except AnalysisException as error:
            log.warning(
                "view %s was not published: %s", view, str(error).splitlines()[0]
            )
            self.spark.sql(f"DROP VIEW IF EXISTS {view}")
            return False
        return True

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the report at `<root>/reports/<name>` and return the stored data."""
        report = self.report(name)
        report.replace(df)
        return report.read()

    def report(self, name: str) -> StoredTable:
        """Return a storage handle for a report, which may not exist yet."""
        if not _IDENTIFIER.fullmatch(name):
            raise ValueError(f"not a report name: {name!r}")
        return StoredTable(self.spark, f"{self.root}/{_REPORTS}/{name}")

    def superseded_folders(self) -> Iterator[str]:
        """Yield the folders of old versions and aborted writes for all tables and reports."""
        for subfolder in (*LAYERS, _REPORTS):
            for name in files.list_names(self.spark, f"{self.root}/{subfolder}"):
                table = StoredTable(self.spark, f"{self.root}/{subfolder}/{name}")
                latest_folder = table.latest_folder()
                if latest_folder and files.exists(
                    self.spark, f"{latest_folder}/{LAYOUT_FILE}"
                ):
                    table = PartitionedTable(self.spark, table.path, column="")
                yield from table.superseded_folders()

    def _refuse_foreign_table(self, name: str) -> None:
        """Raise if `name` is registered as anything other than an external table.

        All warehouse tables are external. Dropping a managed table would delete data we do not own.
        """
        catalog = self.spark.catalog
        table = self.sql_name(name)
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise TableExistsError(
                f"{table} is not a warehouse table; choose another prefix"
            )

    def _register(self, name: str, stored_table: StoredTable) -> None:
        self.create_layers([route(name)[0]])
        table = self.sql_name(name)
        location = sql_text(stored_table.latest_folder())
        schema = stored_table.read().schema
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            if self.read(name).schema == schema:
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty warehouse with a unique database prefix, for dry runs.

    Its databases are dropped on exit. DataFrames already read from it remain valid.
    """
    prefix = f"trial_{uuid.uuid4().hex[:12]}_"
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), prefix)
    try:
        yield warehouse
    finally:
        for layer in LAYERS:
            spark.sql(f"DROP DATABASE IF EXISTS {warehouse.prefix}{layer} CASCADE")
