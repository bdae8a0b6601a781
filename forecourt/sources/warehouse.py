"""Warehouse tables, each stored as a plain folder of partitioned Parquet files.

A read is a plain file scan. An upsert is an anti join and a union over the partitions affected by the batch, written
back with dynamic partition overwrite; other partitions are neither read nor written. In tables partitioned by ID
range, rows whose IDs are not in the batch are copied without a shuffle.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.columns import any_null, is_true
from forecourt.operators.conform import cast_to_schema
from forecourt.operators.differences import DELETE_FLAG
from forecourt.operators.id_sets import IdSet
from forecourt.operators.joins import fits_broadcast, join_null_safe
from forecourt.operators.tally import ObservedMetrics
from forecourt.sources.datasets import METADATA_FILE, Dataset
from forecourt.sources.folders import Folder, create_scratch_folder
from forecourt.sources.layout import DEFAULT_LAYOUT, Layout
from forecourt.sources.unit_of_work import PendingWrite, UnitOfWork

_MAX_FILES_PER_BUCKET = 4


class Warehouse:
    """A folder of tables named ``<area>/<table>``, such as ``mirrors/rentals`` or ``marts/daily_close``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path).absolute()

    def table(self, name: str, layout: Layout = DEFAULT_LAYOUT) -> "Table":
        return Table(self, name, layout)

    def unit_of_work(self, job_name: str, label: str | None = None) -> UnitOfWork:
        return UnitOfWork(self.folder / f"_work/{job_name}", label)


class Table:
    """A warehouse table. `layout` takes effect on create or replace; until then the stored layout is used.

    Every write belongs to a unit of work. Until that unit commits, the change is visible only to readers that pass
    the unit as `after`.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, layout: Layout = DEFAULT_LAYOUT
    ):
        self.warehouse = warehouse
        self.name = name
        self.layout = layout
        self.folder = warehouse.folder / name

    def exists(self) -> bool:
        return self._find() is not None

    def ensure(self, schema: str | StructType) -> Self:
        """Create an empty table if it does not exist, or add any missing columns to its schema."""
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        if not (dataset := self._find()):
            empty_df = (
                self.warehouse.spark.range(0)
                .select(F.lit(None).cast(declared_schema).alias("row"))
                .select("row.*")
            )
            Dataset(
                self.folder,
                self.layout.with_folders(empty_df).schema.toNullable(),
                self.layout,
            ).describe()
        elif missing_columns := [
            column
            for column in declared_schema
            if column.name not in dataset.schema.names
        ]:
            replace(
                dataset, schema=StructType([*dataset.schema, *missing_columns])
            ).describe()
        return self

    def stored(self) -> Dataset:
        if not (dataset := self._find()):
            raise FileNotFoundError(f"No table is stored at {self.folder.path}")
        return dataset

    def version(self) -> int:
        """Return the table version, which increments on every data change, or 0 if the table does not exist."""
        return dataset.version if (dataset := self._find()) else 0

    def properties(self) -> dict[str, Any]:
        return dict(dataset.properties) if (dataset := self._find()) else {}

    def read(
        self,
        predicate: Column | None = None,
        *,
        ranges: Collection[int] | None = None,
        after: UnitOfWork | None = None,
        by_bucket: bool = False,
    ) -> DataFrame:
        """Read the table, optionally limited to ID `ranges`. `predicate` may also use derived partition columns."""
        state = self._state(after)
        df = state.scan(by_bucket)
        if ranges is not None:
            df = df.filter(state.target.layout.in_ranges(ranges))
        columns = (f"`{name}`" for name in state.target.visible.names)
        return (df if predicate is None else df.filter(predicate)).selectExpr(*columns)

    def replace(
        self,
        rows: DataFrame,
        work: UnitOfWork | None = None,
        metrics: ObservedMetrics | None = None,
        *,
        gathered: bool = False,
    ) -> DataFrame:
        """Overwrite the data, schema and properties and return the stored rows. Without `work`, commit immediately.

        Set `gathered` to skip repartitioning when each output file's rows are already in a single task.
        """
        rows = self.layout.with_folders(rows)
        rows = rows if gathered else self.layout.dealt_out(rows)
        with (
            nullcontext(work) if work else self.warehouse.unit_of_work(self.name)
        ) as active_work:
            dataset = self._find()
            target = Dataset(
                self.folder,
                rows.schema.toNullable(),
                self.layout,
                dataset.version + 1 if dataset else 1,
            )
            active_work.stage(PendingWrite(target, is_new=not dataset), rows, metrics)
        return self.read(after=work)

    def append(self, rows: DataFrame, work: UnitOfWork) -> DataFrame:
        """Append rows and return the materialized batch. Affected partitions are rewritten to avoid small files."""
        return self._merge(rows, (), work)

    def upsert(self, rows: DataFrame, work: UnitOfWork) -> DataFrame:
        """Upsert rows by key and return the materialized batch.

        A row with `DELETE_FLAG` set is a tombstone that only deletes its key. A tombstone is also how a key is removed
        from its old partition when the partition is not determined by the key alone.
        """
        if not self.layout.key:
            raise ValueError(f"{self.folder.path} has no key: append to it")
        return self._merge(rows, self.layout.key, work)

    def set_properties(self, work: UnitOfWork, **properties: Any) -> None:
        state = self._state(work)
        work.amend(
            replace(
                state,
                target=replace(
                    state.target, properties={**state.target.properties, **properties}
                ),
            )
        )

    def _merge(
        self, rows: DataFrame, key: Sequence[str], work: UnitOfWork
    ) -> DataFrame:
        dataset = self._find()
        layout, visible_schema = (
            (dataset.layout, dataset.visible)
            if dataset
            else (self.layout, rows.drop(DELETE_FLAG).schema)
        )
        flagged_df = rows.withColumn(
            DELETE_FLAG,
            is_true(DELETE_FLAG) if DELETE_FLAG in rows.columns else F.lit(False),
        )
        aligned_df = cast_to_schema(
            flagged_df, StructType([*visible_schema]).add(DELETE_FLAG, "boolean")
        )
        metrics = ObservedMetrics(partitions=F.collect_set(layout.partition()))
        batch_df = work.keep(metrics.on(layout.with_folders(aligned_df)))
        inserts_df = batch_df.filter(~F.col(DELETE_FLAG)).drop(DELETE_FLAG)
        partitions = sorted(metrics.get("partitions", ()))

        if not dataset:
            target = Dataset(self.folder, inserts_df.schema, layout, version=1)
            work.stage(PendingWrite(target, is_new=True), layout.dealt_out(inserts_df))
        elif partitions:
            existing_df = dataset.scan().filter(layout.in_partitions(partitions))
            deletes_df = (
                batch_df
                if layout.nulls_match
                else batch_df.filter(F.col(DELETE_FLAG) | ~any_null(key))
            )
            if (
                key
                and layout.range_of in key
                and not _needs_compaction(existing_df, layout, partitions)
            ):
                merged_df = _apply_changes(
                    existing_df, deletes_df.select(*key), inserts_df, layout
                )
            else:
                existing_df = (
                    join_null_safe(
                        existing_df, deletes_df.select(*key), key, "left_anti"
                    )
                    if key
                    else existing_df
                )
                merged_df = layout.dealt_out(existing_df.unionByName(inserts_df))
            target = replace(dataset, version=dataset.version + 1)
            work.stage(
                PendingWrite(target, partitions=partitions if layout.folders else None),
                merged_df,
            )
        return batch_df.drop(*layout.hidden, *{DELETE_FLAG}.difference(rows.columns))

    def _find(self) -> Dataset | None:
        metadata = self.folder.read_json(METADATA_FILE)
        return Dataset.from_json(self.folder, metadata) if metadata else None

    def _state(self, after: UnitOfWork | None) -> PendingWrite:
        return (after and after.output_for(self.folder)) or PendingWrite(self.stored())


def _apply_changes(
    existing_df: DataFrame,
    delete_keys_df: DataFrame,
    inserts_df: DataFrame,
    layout: Layout,
) -> DataFrame:
    """Delete the given keys and add the new rows. Existing rows are shuffled only if they may match a deleted key."""
    if fits_broadcast(delete_keys_df):
        retained_df = join_null_safe(
            existing_df,
            F.broadcast(delete_keys_df),
            delete_keys_df.columns,
            "left_anti",
        )
        return retained_df.unionByName(layout.dealt_out(inserts_df))
    may_match = IdSet.of(delete_keys_df, layout.range_of).may_hold_or_null(
        layout.range_of
    )
    unmatched_df = join_null_safe(
        existing_df.filter(may_match),
        delete_keys_df,
        delete_keys_df.columns,
        "left_anti",
    )
    return existing_df.filter(~may_match).unionByName(
        layout.dealt_out(unmatched_df.unionByName(inserts_df))
    )


def _needs_compaction(
    existing_df: DataFrame, layout: Layout, partitions: Collection[str]
) -> bool:
    """Return whether any bucketed partition has too many files. Scans combine small files, but not by bucket."""
    file_counts = Counter(
        map(layout.partition_of, existing_df.inputFiles() if layout.buckets else ())
    )
    return any(
        file_counts[partition] > _MAX_FILES_PER_BUCKET * layout.buckets
        for partition in partitions
    )


def open_warehouse(spark: SparkSession, path: str | None) -> Warehouse:
    """Open the warehouse at `path`, or a new one in shared scratch storage if no path is given."""
    return Warehouse(spark, path or create_scratch_folder(spark, "warehouse").path)
