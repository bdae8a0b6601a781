"""Deduplicate versioned records by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK_COLUMN = "_rank"


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark plans a ``row_number() = 1`` filter as a window group limit on both sides of the shuffle. Each
    map task emits one row per key, so keys with many versions or duplicates do not cause skew, and
    unused columns are still pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn(_RANK_COLUMN, row_number)
        .filter(F.col(_RANK_COLUMN) == 1)
        .drop(_RANK_COLUMN)
    )


def newest(
    df: DataFrame, key: Sequence[str], version_col: str = "updated_at"
) -> DataFrame:
    """Return the latest record for each key, keeping one row on ties. Nulls in a key compare as equal."""
    return first_per_key(df, key, F.desc(version_col))
