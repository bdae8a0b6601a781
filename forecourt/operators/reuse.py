"""Avoid recomputing DataFrames that have multiple consumers."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.sources.folders import staged
from forecourt.sources.readers import create_literal_df

_MAX_LITERAL_ROWS = 1000


def shared(df: DataFrame) -> DataFrame:
    """Enable exchange reuse, so that several branches of one query share the upstream scan and shuffle.

    Spark reuses a shuffle only when the branches need the same columns and rows, and pruning normally
    makes them differ. Observing a count of every column blocks pruning here without writing anything.
    """
    return df.observe(f"shared-{uuid4().hex}", *map(F.count, df.columns))


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize an expensive, usually small result as literals, or stage it if large. Return None if empty."""
    head_rows = df.head(_MAX_LITERAL_ROWS + 1)
    if len(head_rows) > _MAX_LITERAL_ROWS:
        return staged(df)
    schema = df.schema.toNullable().toDDL()
    return (
        create_literal_df(df.sparkSession, [row.asDict() for row in head_rows], schema)
        if head_rows
        else None
    )
