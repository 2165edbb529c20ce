"""Publish the analytics models as views over the warehouse tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.analytics.models import MODELS
from vitrine.session import create_small_dataframe
from vitrine.storage.warehouse import Warehouse


def publish_models(warehouse: Warehouse) -> dict[str, bool]:
    """Create or replace every view, continuing on failure, and return a success flag per view.

    Views are not materialized, so they reflect later loads of their source tables.
    """
    return {
        model.view: warehouse.publish_view(
            model.view, model.query.format(source=warehouse.sql_name(model.source))
        )
        for model in MODELS
    }


def describe_views(
    warehouse: Warehouse, view_statuses: Mapping[str, bool]
) -> DataFrame:
    """Return each view's `status` and row count (`nb_lignes`, null for failed views)."""
    failed_rows = [
        (view, "failed", None)
        for view, succeeded in view_statuses.items()
        if not succeeded
    ]
    count_dfs = [
        warehouse.read(view).select(F.lit(view), F.lit("published"), F.count("*"))
        for view, succeeded in view_statuses.items()
        if succeeded
    ]
    ddl = "view_name string, status string, nb_lignes bigint"
    return reduce(
        DataFrame.union,
        count_dfs,
        create_small_dataframe(warehouse.spark, failed_rows, ddl),
    )
