"""Mirrors: local copies of the source tables, reloaded in full or updated incrementally from a watermark."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import all_of, is_true
from forecourt.functions.dates import timestamp_ntz_literal, utc_now
from forecourt.ingest.load_log import (
    ARRIVAL,
    EMPTY,
    FAILED,
    FULL,
    INCREMENTAL,
    LOAD_LOG_TABLE,
    SUCCESS,
    LoadLog,
    LoadResult,
    try_load,
)
from forecourt.operators.differences import DELETE_FLAG
from forecourt.operators.heavy_hitters import HeavyHitters
from forecourt.operators.id_sets import IdSet
from forecourt.operators.parallel import run_concurrently
from forecourt.operators.tally import ObservedMetrics
from forecourt.operators.versions import newest
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources.catalog import LANDED_AT, TENANT, TableSpec
from forecourt.sources.layout import Layout, id_range, ranged
from forecourt.sources.readers import Source
from forecourt.sources.unit_of_work import UnitOfWork
from forecourt.sources.warehouse import Table, Warehouse

LOADED_AT = "_loaded_at"
SOURCE_TABLE = "_source_table"
LINEAGE_COLUMNS = (LOADED_AT, SOURCE_TABLE)


def with_lineage(df: DataFrame, source_table: str, loaded_at: datetime) -> DataFrame:
    return df.withColumns(
        {LOADED_AT: timestamp_ntz_literal(loaded_at), SOURCE_TABLE: F.lit(source_table)}
    )


def filter_by_tenant(df: DataFrame, tenant_code: int | None) -> DataFrame:
    """Filter to one tenant. Return all rows if no tenant is given or the table has no tenant column."""
    return (
        df.filter(F.col(TENANT) == tenant_code)
        if tenant_code is not None and TENANT in df.columns
        else df
    )


class Mirror(Table):
    """A local copy of one source table. A row with a null in its key matches no stored row, so it is appended.

    Batch metrics are observed during the write: the row count, watermark and id ranges for the load log, and the
    hot keys for downstream jobs.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        crowded_above: int = DEFAULT_SETTINGS.crowded_above,
    ):
        if spec.key:
            layout = (ranged if spec.versioned else Layout)(spec.key, nulls_match=False)
        else:
            layout = Layout(
                partition_by=("_load_day",),
                derived={"_load_day": f"to_date({LOADED_AT})"},
            )
        super().__init__(warehouse, f"mirrors/{spec.name}", layout)
        self.spec = spec
        self.crowded_above = crowded_above

    def frequent(self, column: str) -> HeavyHitters:
        """Return the heavy hitters of a skewed column, over all batches since the last full load."""
        return HeavyHitters.from_pairs(
            self.properties().get("frequent", {}).get(column, ())
        )

    def codes(self) -> list[str]:
        """Return the distinct values received in the table's code column, including those in superseded versions."""
        return self.properties().get("codes", [])

    def code_tally(self, tenant_code: int | None) -> ObservedMetrics:
        """Build the metrics that collect distinct codes. Observe them on the source rows, then pass them to `store`."""
        if not self.spec.coded:
            return ObservedMetrics()
        matches_tenant = (
            F.lit(True) if tenant_code is None else F.col(TENANT) == tenant_code
        )
        return ObservedMetrics(
            codes=F.collect_set(F.when(matches_tenant, F.col(self.spec.coded)))
        )

    def store(
        self,
        batch_df: DataFrame,
        mode: str,
        work: UnitOfWork,
        source_metrics: ObservedMetrics,
    ) -> LoadResult:
        """Write a batch that already has the `with_lineage` columns. A `FULL` load overwrites the mirror."""
        metrics = self._tally(batch_df)
        if mode == FULL:
            written_df = self.replace(batch_df, work, metrics)
        else:
            written_df = (self.upsert if self.spec.key else self.append)(
                metrics.on(batch_df), work
            )
        row_count = metrics.get("rows", 0)

        def get_heavy_hitters(column: str) -> HeavyHitters:
            # In a very large batch, such as an initial load, the sketch's error could hide a hot key.
            use_sketch = HeavyHitters.blind_below(row_count) <= self.crowded_above
            batch_hitters = (
                HeavyHitters.from_pairs(metrics.get(column, ()))
                if use_sketch
                else HeavyHitters.counted(written_df, column)
            )
            return (
                batch_hitters
                if mode == FULL
                else batch_hitters.merged(self.frequent(column))
            )

        codes = {
            *source_metrics.get("codes", ()),
            *(() if mode == FULL else self.codes()),
        }
        heavy_hitters = {
            column: get_heavy_hitters(column).pairs() for column in self.spec.skewed
        }
        self.set_properties(work, frequent=heavy_hitters, codes=sorted(codes))
        id_ranges = (
            None
            if mode == FULL or not self.layout.range_of
            else sorted(metrics.get("ranges", ()))
        )
        return LoadResult(
            self.spec.name,
            mode,
            SUCCESS,
            row_count,
            metrics.get("mark"),
            id_ranges=id_ranges,
        )

    def _tally(self, batch_df: DataFrame) -> ObservedMetrics:
        not_deleted = (
            ~is_true(DELETE_FLAG) if DELETE_FLAG in batch_df.columns else F.lit(True)
        )
        agg_exprs = {column: HeavyHitters.sketch(column) for column in self.spec.skewed}
        if self.spec.watermark:
            agg_exprs["mark"] = F.max(
                F.when(not_deleted, F.col(self.spec.watermark))
            ).cast("timestamp_ntz")
        if self.layout.range_of:
            agg_exprs["ranges"] = F.collect_set(id_range(self.layout.range_of))
        return ObservedMetrics(rows=F.count_if(not_deleted), **agg_exprs)


class TableLoad(NamedTuple):
    """The context for loading one table in a run. `delivered` observes the source rows before deduplication."""

    mirror: Mirror
    run_at: datetime
    work: UnitOfWork
    delivered: ObservedMetrics

    def store(self, batch_df: DataFrame, mode: str) -> LoadResult:
        with_lineage_df = with_lineage(batch_df, self.mirror.spec.name, self.run_at)
        return self.mirror.store(with_lineage_df, mode, self.work, self.delivered)


class MirrorLoader:
    """Loads source tables into their mirrors, reading each batch from the source once.

    Args:
        warehouse: The warehouse that holds the mirrors and the load log.
        settings: Provides the tenant and the lookback window for a table's first incremental load.
        count_mirrors: Whether to log each mirror's row count after an incremental load.
        start_in_full: Whether a table's first load is a full load instead of covering only the lookback window.
    """

    mode = INCREMENTAL
    marked_by: Collection[str] = (FULL, INCREMENTAL)

    def __init__(
        self,
        warehouse: Warehouse,
        settings: Settings = DEFAULT_SETTINGS,
        count_mirrors: bool = False,
        start_in_full: bool = False,
    ):
        self.warehouse = warehouse
        self.settings = settings
        self.count_mirrors = count_mirrors
        self.start_in_full = start_in_full
        self.log = LoadLog(warehouse)

    def load(
        self,
        source: Source,
        specs: Sequence[TableSpec],
        full: bool = False,
        as_of: datetime | None = None,
    ) -> list[LoadResult]:
        """Load the tables concurrently and log the results. A table that fails does not stop the others.

        The batches and their watermarks are committed in one unit of work, so an interrupted run stores both or
        neither. Pass `as_of` to replay a past run using only the rows that had landed by then.
        """
        run_at = as_of or utc_now()

        def load_table(spec: TableSpec) -> LoadResult:
            mirror = Mirror(self.warehouse, spec, self.settings.crowded_above)
            watermark = watermarks.get(spec.name)
            load = TableLoad(
                mirror, run_at, work, mirror.code_tally(self.settings.tenant_code)
            )
            if is_full_load := full or self._needs_full_load(mirror, watermark):
                result = try_load(
                    spec.name,
                    FULL,
                    lambda: self._reload(_read_landed_rows(source, spec, as_of), load),
                )
            else:
                result = try_load(
                    spec.name,
                    self.mode,
                    lambda: self._advance(
                        _read_landed_rows(source, spec, as_of), load, watermark
                    ),
                )
            if result.status == FAILED:
                work.withdraw(mirror.folder)
            return (
                replace(result, mirror_rows=_count_mirror_rows(load))
                if self.count_mirrors and not is_full_load
                else result
            )

        with self.warehouse.unit_of_work(LOAD_LOG_TABLE) as work:
            watermarks = {} if full else self.log.marks(self.marked_by)
            results = run_concurrently(self.warehouse.spark, load_table, specs)
            self.log.record(results, run_at, work)
        return results

    def replay(
        self, runs: Sequence[tuple[datetime, Source]], specs: Sequence[TableSpec]
    ) -> DataFrame:
        """Replay past incremental loads, continuing after failures. Store the health report and return the load log."""
        for run_at, source in runs:
            self.load(source, specs, as_of=run_at)
        self.log.store_health()
        return self.log.read()

    def _needs_full_load(self, mirror: Mirror, watermark: datetime | None) -> bool:
        return not mirror.spec.watermark or (
            self.start_in_full and not (watermark and mirror.exists())
        )

    def _reload(self, df: DataFrame, load: TableLoad) -> LoadResult:
        result = load.store(
            self._current(load.delivered.on(df), load.mirror.spec), FULL
        )
        return replace(
            result,
            status=SUCCESS if result.rows_loaded else EMPTY,
            mirror_rows=result.rows_loaded,
        )

    def _advance(
        self, df: DataFrame, load: TableLoad, watermark: datetime | None
    ) -> LoadResult:
        """Load the rows after the watermark, or those in the lookback window if the table has no watermark yet."""
        spec = load.mirror.spec
        watermark = watermark or load.run_at - timedelta(self.settings.lookback_days)
        incremental_df = load.delivered.on(
            df.filter(F.col(spec.watermark) > timestamp_ntz_literal(watermark))
        )
        result = load.store(self._current(incremental_df, spec), self.mode)
        return replace(result, watermark=result.watermark or watermark)

    def _current(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        # A record's latest version determines its tenant, so deduplicate before filtering by tenant.
        if spec.versioned and spec.key:
            df = newest(df, spec.key, spec.watermark)
        return filter_by_tenant(df, self.settings.tenant_code)


class ArrivalTimeLoader(MirrorLoader):
    """Uses arrival time instead of update time as the watermark, so late-arriving rows are not missed.

    Only new and updated rows are written: those whose key is missing from the mirror or stored with an older
    version. A table that is unversioned or has no mirror yet is loaded in full.
    """

    mode = ARRIVAL
    marked_by = (ARRIVAL,)

    def _needs_full_load(self, mirror: Mirror, watermark: datetime | None) -> bool:
        return not (mirror.layout.range_of and mirror.exists())

    def _advance(
        self, df: DataFrame, load: TableLoad, watermark: datetime | None
    ) -> LoadResult:
        spec = load.mirror.spec
        watermark = watermark or load.mirror.read().agg(F.max(LANDED_AT)).first()[0]
        landed_df = load.delivered.on(
            df.filter(F.col(LANDED_AT) >= timestamp_ntz_literal(watermark))
            if watermark
            else df
        )
        metrics = ObservedMetrics(
            mark=F.max(LANDED_AT), ranges=F.collect_set(id_range(spec.key[0]))
        )
        incoming_df = load.work.keep(metrics.on(self._current(landed_df, spec)))
        key_prefilter = IdSet.of(incoming_df, spec.key[0]).may_hold_or_null(spec.key[0])
        existing_df = load.mirror.read(key_prefilter, ranges=metrics.get("ranges", ()))
        keys_match = all_of(
            incoming_df[name].eqNullSafe(existing_df[name]) for name in spec.key
        )
        upserts_df = incoming_df.join(
            existing_df,
            keys_match & (existing_df[spec.watermark] >= incoming_df[spec.watermark]),
            "left_anti",
        )
        return replace(
            load.store(upserts_df, self.mode),
            watermark=metrics.get("mark") or watermark,
        )


def _read_landed_rows(
    source: Source, spec: TableSpec, as_of: datetime | None
) -> DataFrame:
    df = source.read(spec)
    return (
        df.filter(F.col(LANDED_AT) <= timestamp_ntz_literal(as_of))
        if as_of and LANDED_AT in df.columns
        else df
    )


def _count_mirror_rows(load: TableLoad) -> int:
    mirror_exists = load.work.output_for(load.mirror.folder) or load.mirror.exists()
    return load.mirror.read(after=load.work).count() if mirror_exists else 0
