"""Track the latest version of each key and convert updates into deltas for running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column
from forecourt.functions.numbers import total
from forecourt.operators.joins import join_null_safe
from forecourt.operators.reshape import explode_rows
from forecourt.operators.versions import first_per_key, newest
from forecourt.sources.catalog import UPDATED_AT
from forecourt.sources.unit_of_work import UnitOfWork
from forecourt.sources.warehouse import Table

REPLACED_COLUMN = "replaced"

_IS_STORED_COLUMN = "_is_stored"


def get_updates_with_previous(
    batch_df: DataFrame, stored_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the batch's latest row per key if it is new or newer, with the stored values in a ``replaced`` struct."""
    value_columns = [name for name in batch_df.columns if name not in key_columns]
    joined_df = join_null_safe(
        newest(batch_df, key_columns),
        stored_df.select(*key_columns, F.struct(*value_columns).alias(REPLACED_COLUMN)),
        key_columns,
    )
    return joined_df.filter(
        F.isnull(REPLACED_COLUMN)
        | (F.col(UPDATED_AT) > F.col(f"{REPLACED_COLUMN}.{UPDATED_AT}"))
    )


def get_updates(
    batch_df: DataFrame, stored_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Like `get_updates_with_previous`, without ``replaced``. Ranks stored and batch rows together in one shuffle."""
    stored_versions_df = stored_df.select(
        *key_columns, UPDATED_AT, F.lit(True).alias(_IS_STORED_COLUMN)
    )
    candidates_df = batch_df.withColumn(_IS_STORED_COLUMN, F.lit(False)).unionByName(
        stored_versions_df, allowMissingColumns=True
    )
    latest_df = first_per_key(
        candidates_df, key_columns, F.desc(UPDATED_AT), F.desc(_IS_STORED_COLUMN)
    )
    return latest_df.filter(~F.col(_IS_STORED_COLUMN)).drop(_IS_STORED_COLUMN)


def upsert_state(
    state_table: Table, batch_df: DataFrame, id_ranges: Sequence[int], uow: UnitOfWork
) -> DataFrame:
    """Upsert a batch's newer versions into a state table and return the resulting changelog.

    Each new version is returned with ``sign`` 1, and the version it replaced with -1. Duplicates and
    stale, out-of-order versions are ignored and not returned. `id_ranges` are the id ranges that
    the batch covers.
    """
    key_columns = state_table.layout.key
    value_columns = [name for name in batch_df.columns if name not in key_columns]
    state_table.ensure(
        batch_df.withColumn(
            REPLACED_COLUMN, F.struct(*value_columns)
        ).schema.toNullable()
    )
    upserted_df = state_table.upsert(
        get_updates_with_previous(
            batch_df, state_table.read(ranges=id_ranges), key_columns
        ),
        uow,
    )
    signed_versions = explode_rows(
        {"sign": F.lit(1), "version": F.struct(*value_columns)},
        {"sign": F.lit(-1), "version": REPLACED_COLUMN},
    )
    return (
        upserted_df.select(*key_columns, signed_versions)
        .filter(F.isnotnull("version"))
        .select(*key_columns, "sign", "version.*")
    )


def net_change(value: ColumnOrName) -> Column:
    """Aggregate signed changelog rows into the net change in the sum of `value`."""
    return total(
        F.when(F.col("sign") > 0, as_column(value)).otherwise(-as_column(value))
    )


def net_count(condition: Column) -> Column:
    """Aggregate signed changelog rows into the net change in the number of rows matching `condition`."""
    return total(F.when(condition, F.col("sign")))
