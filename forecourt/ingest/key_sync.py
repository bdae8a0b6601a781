"""Key-based reconciliation, which repairs a mirror table that has drifted from its source without a full reload.

Watermark-based loads miss late-arriving rows and upstream deletes. This load compares only the key and version
of every row on both sides, and then fetches full rows for the keys that differ.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.ingest.load_log import SYNC, LoadResult
from forecourt.ingest.mirrors import LINEAGE_COLUMNS, TableLoad, Mirror, MirrorLoader
from forecourt.operators.differences import (
    DELETE,
    INSERT,
    UPDATE,
    build_replacement_batch,
)
from forecourt.operators.id_sets import IdSet
from forecourt.operators.joins import join_null_safe
from forecourt.operators.reshape import union_all
from forecourt.sources.catalog import TableSpec
from forecourt.sources.layout import Layout
from forecourt.sources.warehouse import Table, Warehouse


class KeySyncLoader(MirrorLoader):
    """Syncs each mirror with its source's current rows, however old the drift. Key comparison is null-safe.

    Unchanged rows keep their load timestamp, and ID ranges without changes are not rewritten. Every repaired key is
    logged to ``repairs/<table>``. Tables without a key or an existing mirror fall back to a full load.
    """

    mode = SYNC

    def _needs_full_load(self, mirror: Mirror, watermark: datetime | None) -> bool:
        return not (mirror.spec.key and mirror.exists())

    def _advance(
        self, source_df: DataFrame, load: TableLoad, watermark: datetime | None
    ) -> LoadResult:
        spec = load.mirror.spec
        repairs = load.work.keep(
            _diff_against_source(
                load.mirror.read().drop(*LINEAGE_COLUMNS),
                self._current(source_df, spec),
                spec,
            )
        )
        upsert_keys, stale_keys = (
            repairs.filter(F.col("action") != excluded).select(*spec.key)
            for excluded in (DELETE, INSERT)
        )
        if id_column := load.mirror.layout.range_of:
            source_df = source_df.filter(
                IdSet.of(upsert_keys, id_column).may_hold(id_column)
                | F.isnull(id_column)
            )
        upserts = join_null_safe(
            self._current(load.delivered.on(source_df), spec),
            upsert_keys,
            spec.key,
            "left_semi",
        )
        result = load.store(build_replacement_batch(stale_keys, upserts), self.mode)
        _get_repair_log(self.warehouse, spec).append(
            repairs.withColumn("run_no", F.lit(self.log.next_run())), load.work
        )
        return result


def read_repaired_keys(warehouse: Warehouse, specs: Sequence[TableSpec]) -> DataFrame:
    """Union the repair logs of the given tables, renaming each table's first key column to ``document_id``."""
    return union_all(
        _get_repair_log(warehouse, spec)
        .read()
        .withColumnRenamed(spec.key[0], "document_id")
        .select(F.lit(spec.name).alias("table_name"), "*")
        for spec in specs
    )


def _get_repair_log(warehouse: Warehouse, spec: TableSpec) -> Table:
    return warehouse.table(f"repairs/{spec.name}", Layout(partition_by=("run_no",)))


def _diff_against_source(
    mirror_df: DataFrame, source_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each key that differs, with its ``action`` and, for versioned tables, its old and new update timestamps.

    Unversioned tables are compared by row hash. A key that is duplicated in the mirror also counts as a difference.
    """

    def select_versions(df: DataFrame, side: str) -> DataFrame:
        version = (
            F.col(spec.watermark)
            if spec.versioned
            else F.xxhash64(F.to_json(F.struct(*source_df.columns)))
        )
        return df.select(
            *spec.key, *alias_columns(version=version, is_old=F.lit(side == "old"))
        )

    def aggregate_side(side: str, side_filter: Column) -> list[Column]:
        return [
            F.max(F.when(side_filter, F.col("version"))).alias(side),
            F.count_if(side_filter).alias(f"{side}_copies"),
        ]

    def get_updated_at(side: str) -> Column:
        return (F.col(side) if spec.versioned else F.lit(None)).cast("timestamp_ntz")

    all_versions = select_versions(mirror_df, "old").unionByName(
        select_versions(source_df, "new")
    )
    versions_by_key = all_versions.groupBy(*spec.key).agg(
        *aggregate_side("old", F.col("is_old")),
        *aggregate_side("new", ~F.col("is_old")),
    )
    action = (
        F.when(F.col("old_copies") == 0, INSERT)
        .when(F.col("new_copies") == 0, DELETE)
        .otherwise(UPDATE)
    )
    return versions_by_key.filter(
        "NOT (old <=> new AND old_copies = new_copies)"
    ).select(
        *spec.key,
        *alias_columns(
            action=action,
            old_updated_at=get_updated_at("old"),
            new_updated_at=get_updated_at("new"),
        ),
    )
