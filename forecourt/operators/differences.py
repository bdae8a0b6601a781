"""Diff two snapshots of a table and build the upsert batch that applies the changes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# Marks the rows of an upsert batch whose key should be deleted from the table. This column is never persisted.
DELETE_FLAG = "_remove"


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    ignored_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per changed key, with the ``old`` and ``new`` rows as structs and the ``action``.

    Both inputs must have the same columns and unique keys. Keys and values are compared with null-safe equality.
    """

    def to_keyed_struct(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.struct(*key_cols).alias("key"), F.struct(*new_df.columns).alias(side)
        )

    action = (
        F.when(F.isnull("old"), INSERT).when(F.isnull("new"), DELETE).otherwise(UPDATE)
    )
    joined_df = (
        to_keyed_struct(old_df, "old")
        .join(to_keyed_struct(new_df, "new"), "key", "full")
        .select("old", "new", action.alias("action"))
    )
    return joined_df.filter(
        differs_in(field for field in new_df.schema if field.name not in ignored_cols)
    )


def differs_in(fields: Iterable[StructField], tolerance: float = 0) -> Column:
    """Return a predicate for `diff_by_key` rows that were inserted, deleted or changed in any of `fields`.

    Doubles count as changed only if they differ by more than `tolerance`.
    """

    def build_equality_sql(field: StructField) -> str:
        old = f"old.`{field.name}`"
        new = f"new.`{field.name}`"
        is_close = (
            f"abs({old} - {new}) <= {tolerance}"
            if isinstance(field.dataType, DoubleType)
            else "false"
        )
        return f"({old} <=> {new} OR ({is_close}) IS TRUE)"

    return (F.col("action") != UPDATE) | ~F.expr(
        " AND ".join(map(build_equality_sql, fields))
    )


def diff_to_upsert_batch(diff_df: DataFrame) -> DataFrame:
    """Convert `diff_by_key` output to an upsert batch: every old row marked with `DELETE_FLAG`, plus every new row."""
    versions = F.array(
        F.col("old").withField(DELETE_FLAG, F.lit(True)),
        F.col("new").withField(DELETE_FLAG, F.lit(False)),
    )
    return diff_df.select(F.inline(versions)).dropna(subset=DELETE_FLAG)


def build_replacement_batch(keys_df: DataFrame, replacement_df: DataFrame) -> DataFrame:
    """Build an upsert batch that replaces all rows for the given keys. Keys with no replacement rows are deleted."""
    return replacement_df.unionByName(
        keys_df.withColumn(DELETE_FLAG, F.lit(True)), allowMissingColumns=True
    )
