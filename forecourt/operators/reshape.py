"""Grouping sets, pivots and unions."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column, alias_columns


def aggregate_grouping_sets(
    df: DataFrame,
    grains: Mapping[str, Sequence[str]],
    *measures: Column,
    within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate at several named grains in one pass, adding the `within` columns to every grouping set.

    Columns that are not part of a grain are null. The ``grain`` column distinguishes these from null group values.
    """
    dimensions = list(
        dict.fromkeys(name for columns in grains.values() for name in columns)
    )
    grouping_sets = [[*within, *columns] for columns in grains.values()]
    grouped = df.groupingSets(grouping_sets, *within, *dimensions).agg(
        F.grouping_id().alias("grain"), *measures
    )

    def grouping_id(columns: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in columns
        )

    label = F.coalesce(
        *[
            F.when(F.col("grain") == grouping_id(columns), name)
            for name, columns in grains.items()
        ]
    )
    return grouped.select(
        label.alias("grain"), *[name for name in grouped.columns if name != "grain"]
    )


def matrix(
    df: DataFrame,
    index: Sequence[ColumnOrName],
    pivot_col: ColumnOrName,
    headers: Mapping[Any, str],
    value: ColumnOrName,
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    """Pivot in a single aggregation, with `headers` mapping each pivot value to its output column name.

    The columns are fixed in advance, so no job is needed to discover them and columns without data are kept.
    """
    pivot_col, value = as_column(pivot_col), as_column(value)
    agg_exprs = [
        aggregate(F.when(pivot_col == key, value)).alias(header)
        for key, header in headers.items()
    ]
    return df.groupBy(*index).agg(*agg_exprs)


def explode_rows(*rows: Mapping[str, ColumnOrName]) -> Column:
    """Return a generator for ``select`` that expands each input row into `rows`, which must share column names."""
    return F.inline(F.array(*[F.struct(*alias_columns(**row)) for row in rows]))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
