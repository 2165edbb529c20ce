"""Row numbers and running totals over data that is too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.storage.scratch import materialize

RANGE_ID_COLUMN = "_slice"


def with_range_id(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Partition `df` into ranges of about equal size and add the range ID as `RANGE_ID_COLUMN`.

    Range boundaries can differ between evaluations, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_ID_COLUMN, F.spark_partition_id()
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add `output_col`, the inclusive running sum of `weight` in each `within` group.

    If `total` is given, that column gets the group total. `order_by` must have no ties in a group,
    and the `within` columns must not be null. Each range partition is summed by one task and offset
    by the sum of the preceding ranges.
    """
    partitioned = materialize(with_range_id(df, [*within, *order_by]))
    return _add_totals(partitioned, output_col, weight, order_by, within, total)


def _add_totals(
    partitioned: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    columns = partitioned.drop(RANGE_ID_COLUMN).columns
    range_window = Window.partitionBy(*within, RANGE_ID_COLUMN)
    running_window = range_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_total = F.sum(weight).over(running_window)
    group_total = F.sum(weight).over(range_window)
    # Spark coalesces small partitions, and a single range needs no offsets.
    if len(partitioned.inputFiles()) == 1:
        partitioned = partitioned.coalesce(1)
    else:
        partitioned = partitioned.join(
            _range_offsets(partitioned, weight, within), [*within, RANGE_ID_COLUMN]
        )
        running_total = F.col("_start") + running_total
        group_total = F.col("_total")
    new_columns = {output_col: running_total} | ({total: group_total} if total else {})
    return partitioned.withColumns(new_columns).select(*columns, *new_columns)


def _range_offsets(
    partitioned: DataFrame, weight: Column, within: Sequence[str]
) -> DataFrame:
    """Return `_start` (sum of preceding ranges) and `_total` (group sum) per group and range."""
    group_window = Window.partitionBy(*within)
    range_sums = partitioned.groupBy(*within, RANGE_ID_COLUMN).agg(
        F.sum(weight).alias("_sum")
    )
    return range_sums.withColumns(
        {
            "_start": F.sum("_sum").over(group_window.orderBy(RANGE_ID_COLUMN))
            - F.col("_sum"),
            "_total": F.sum("_sum").over(group_window),
        }
    )


class RowNumberer:
    """Materializes a DataFrame once so that its rows can be numbered in several ways."""

    def __init__(self, df: DataFrame):
        self._stored = materialize(df.withColumn(RANGE_ID_COLUMN, F.lit(0)))

    @property
    def rows(self) -> DataFrame:
        """The materialized rows, without row numbers."""
        return self._stored.drop(RANGE_ID_COLUMN)

    def add(
        self,
        output_col: str,
        order_by: Sequence[Column | str],
        condition: Column | None = None,
    ) -> DataFrame:
        """Filter the rows by `condition`, if given, and number them as in `with_row_number`."""
        partitioned = (
            self._stored if condition is None else self._stored.where(condition)
        )
        # Data that Spark coalesced into a single file already forms a single range.
        if len(partitioned.inputFiles()) > 1:
            partitioned = materialize(with_range_id(partitioned, order_by))
        return _add_totals(partitioned, output_col, F.lit(1), order_by)


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `output_col` with consecutive row numbers 1 to N by `order_by`, which must have no ties.

    `df` is evaluated once.
    """
    return RowNumberer(df).add(output_col, order_by)
