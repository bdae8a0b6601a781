"""Top-N, row numbers and running aggregates that scale to groups of any size."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName
from forecourt.functions.numbers import zero_if_null
from forecourt.sources.folders import staged

_SLICE_COLUMN = "_slice"


class MergeableAggregate(NamedTuple):
    """An aggregate computed from partial results. `merge` combines two of them, either of which may be null."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def max_of(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Add a column for each aggregate, computed over the group's preceding rows and excluding the current row.

    `order_by` must define a total order. A window over `by` would put each group in one task, or the whole
    table if `by` is empty. Instead, the rows are range-partitioned evenly and the window runs within each
    partition. A group that spans partitions receives its aggregate from the earlier ones as a carry-over. Only
    the first group in a partition can have one, so at most one row per partition is broadcast.

    The partitions are staged because range bounds are sampled, and both consumers must see the same bounds.
    """
    partitioned = staged(
        rows.repartitionByRange(*by, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    prior_partitions = (
        Window.partitionBy(*by)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rows = (
        Window.partitionBy(_SLICE_COLUMN, *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = F.struct(_SLICE_COLUMN, *by)

    subtotals = partitioned.groupBy(_SLICE_COLUMN, *by).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    carryovers = subtotals.select(
        join_key.alias("_piece"),
        F.count(_SLICE_COLUMN).over(prior_partitions).alias("_earlier"),
        *[
            spec.aggregate(name).over(prior_partitions).alias(name)
            for name, spec in aggregates.items()
        ],
    ).filter(F.col("_earlier") > 0)

    joined = partitioned.join(
        F.broadcast(carryovers), join_key == F.col("_piece"), "left"
    ).drop("_piece", "_earlier")
    return joined.withColumns(
        {
            name: spec.merge(F.col(name), spec.aggregate(spec.value).over(prior_rows))
            for name, spec in aggregates.items()
        }
    ).drop(_SLICE_COLUMN)


def with_row_numbers(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group, without shuffling a whole group to one task."""
    counted = with_running_aggregates(rows, order_by, by, **{name: sum_of(F.lit(1))})
    return counted.withColumn(name, F.col(name) + 1)


def top_n_per_group(
    rows: DataFrame, order_by: Sequence[ColumnOrName], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in ``place``.

    For small `n`, each task drops the remaining rows before the shuffle. Spark only does this up to its
    window group limit threshold, so a larger `n` falls back to `with_row_numbers`.
    """
    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_rows = with_row_numbers(rows, order_by, by).filter(F.col("place") <= n)
        return top_rows.withColumn("place", F.col("place").cast("int"))
    if not by:
        rows = rows.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)
