"""Append-only audit log of table loads, which also stores the watermarks for incremental loads."""

import logging
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.operators.ordering import top_n_per_group
from forecourt.sources.layout import Layout
from forecourt.sources.readers import create_literal_df
from forecourt.sources.unit_of_work import UnitOfWork
from forecourt.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Job name shared by every unit of work on the mirror tables and the load log.
LOAD_LOG_TABLE = "loads"

FULL = "FULL"
INCREMENTAL = "INCREMENTAL"
ARRIVAL = "ARRIVAL"
SYNC = "SYNC"
STREAM = "STREAM"
SUCCESS = "SUCCESS"
EMPTY = "EMPTY"
FAILED = "FAILED"

LOG_SCHEMA = """run_no int, run_at timestamp_ntz, table_name string, load_mode string, status string,
    rows_loaded bigint, watermark timestamp_ntz, mirror_rows bigint, duration_sec double, error string,
    id_ranges array<bigint>"""
LOG_LAYOUT = Layout(
    partition_by=("_thousand",), derived={"_thousand": "run_no DIV 1000"}
)


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a single table load.

    ``mirror_rows`` is the table's row count after the load, if it was counted. ``id_ranges`` lists the ID ranges that
    the load rewrote; None means that any row may have changed.
    """

    table_name: str
    load_mode: str
    status: str
    rows_loaded: int = 0
    watermark: datetime | None = None
    mirror_rows: int | None = None
    duration_sec: float = 0.0
    error: str | None = None
    id_ranges: Sequence[int] | None = None


class LoadFailedError(RuntimeError):
    """Raised when one or more tables fail to load. See the load log for details."""


def try_load(
    table_name: str, load_mode: str, load_fn: Callable[[], LoadResult]
) -> LoadResult:
    """Run and time a load, converting any exception to a FAILED result so that other tables can still load."""
    start_time = time.monotonic()
    try:
        result = load_fn()
    except Exception as error:
        logger.error("Loading %s failed: %s", table_name, error)
        result = LoadResult(
            table_name, load_mode, FAILED, error=f"{type(error).__name__}: {error}"
        )
    return replace(result, duration_sec=time.monotonic() - start_time)


def raise_on_failures(results: Sequence[LoadResult]) -> None:
    failures = [
        f"{result.table_name} ({result.error})"
        for result in results
        if result.status == FAILED
    ]
    if failures:
        raise LoadFailedError(f"Could not load {', '.join(failures)}")


class LoadLog:
    """Load history with one row per table per run."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("control/load_log", LOG_LAYOUT).ensure(LOG_SCHEMA)

    def next_run(self) -> int:
        return self.table.version() + 1

    def record(
        self, results: Sequence[LoadResult], run_at: datetime, unit_of_work: UnitOfWork
    ) -> None:
        run_metadata = {"run_no": self.next_run(), "run_at": run_at}
        entries = create_literal_df(
            self.warehouse.spark,
            (run_metadata | asdict(result) for result in results),
            LOG_SCHEMA,
        )
        self.table.append(entries, unit_of_work)

    def read(self) -> DataFrame:
        """Read the log, with ``marts_allowed`` set to false on every row of a run in which any table failed."""
        run_succeeded = F.bool_and(F.col("status") != FAILED).over(
            Window.partitionBy("run_no")
        )
        return self.table.read().withColumn("marts_allowed", run_succeeded)

    def marks(
        self, modes: Collection[str] = (FULL, INCREMENTAL)
    ) -> dict[str, datetime]:
        """Return each table's watermark from its latest successful load in these modes, which may not be its maximum.

        Streaming batches are excluded by default: they do not guarantee that all source rows up to their watermark
        have been loaded.
        """
        loads = self.table.read().filter(F.col("load_mode").isin(*modes))
        successful_loads = loads.filter(
            (F.col("status") != FAILED) & F.isnotnull("watermark")
        )
        return dict(
            successful_loads.groupBy("table_name")
            .agg(F.max_by("watermark", "run_no"))
            .collect()
        )

    def ranges_since(self, table_name: str, first_run: int) -> list[int] | None:
        """Return a mirror's ID ranges rewritten from ``first_run`` onward, or None if any range may have changed."""
        ranges_per_load = [
            load.id_ranges for load in self._loads_since(table_name, first_run)
        ]
        return (
            None if None in ranges_per_load else sorted(set().union(*ranges_per_load))
        )

    def earliest_stamp(self, table_name: str, first_run: int) -> datetime | None:
        """Return the earliest load timestamp from ``first_run`` onward, or None if rows may have been deleted."""
        loads = self._loads_since(table_name, first_run)
        may_have_deletes = any(load.load_mode in (FULL, SYNC) for load in loads)
        return (
            None
            if may_have_deletes
            else min((load.run_at for load in loads), default=None)
        )

    def last_run(self) -> DataFrame:
        log = self.table.read()
        return log.filter(F.col("run_no") == log.agg(F.max("run_no")).scalar())

    def latest(self, limit: int = 10) -> DataFrame:
        return top_n_per_group(
            self.table.read(), [F.desc("run_no"), "table_name"], limit
        )

    def store_health(self) -> DataFrame:
        """Write the monitoring table with each table's last run, last status and cumulative load counts."""
        health = (
            self.table.read()
            .groupBy("table_name")
            .agg(
                *alias_columns(
                    last_run_at=F.max_by("run_at", "run_no"),
                    last_status=F.max_by("status", "run_no"),
                    total_rows=F.sum("rows_loaded"),
                    loads=F.count("*"),
                    failures=F.count_if(F.col("status") == FAILED),
                )
            )
        )
        return self.warehouse.table("control/load_health").replace(health)

    def _loads_since(self, table_name: str, first_run: int) -> list[Row]:
        predicate = (
            (F.col("table_name") == table_name)
            & (F.col("run_no") >= first_run)
            & (F.col("status") != FAILED)
        )
        return (
            self.table.read(predicate)
            .select("run_at", "load_mode", "id_ranges")
            .collect()
        )
