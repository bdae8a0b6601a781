"""Ingestion jobs that read a directory of extracts. Without a `warehouse_dir` they write to a new scratch warehouse."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.ingest.load_log import raise_on_failures
from forecourt.ingest.mirrors import LOADED_AT, Mirror, MirrorLoader
from forecourt.ingest.rate_feed import RateLoader
from forecourt.ingest.staging import TYPED_RESERVATION_SCHEMA, conform_table
from forecourt.operators.versions import newest
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources.catalog import FX_FEED, RENTAL_CHARGES, RESERVATIONS, UPSTREAM
from forecourt.sources.readers import ParquetExtracts
from forecourt.sources.warehouse import open_warehouse

ALL_TENANTS_SETTINGS = replace(DEFAULT_SETTINGS, tenant_code=None)

# Default run timestamps for replaying past loads.
RUN_TIMES = (
    datetime(2025, 1, 1),
    datetime(2026, 7, 1),
    datetime(2026, 8, 16),
    datetime(2026, 8, 17),
)


def bronze_full_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite one tenant's mirrors with the current source rows, and return this run's load log."""
    loader = MirrorLoader(open_warehouse(spark, warehouse_dir), settings)
    loader.load(ParquetExtracts(spark, data_dir), UPSTREAM, full=True)
    return loader.log.last_run().select(
        "table_name", "load_mode", "rows_loaded", "watermark", "status", "duration_sec"
    )


def bronze_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ALL_TENANTS_SETTINGS,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Replay incremental loads of the rental charges, and return the mirror with each row's load time."""
    warehouse = open_warehouse(spark, warehouse_dir)
    loader = MirrorLoader(warehouse, settings)
    for run_at in run_times:
        raise_on_failures(
            loader.load(
                ParquetExtracts(spark, data_dir), [RENTAL_CHARGES], as_of=run_at
            )
        )
    mirror_df = Mirror(warehouse, RENTAL_CHARGES).read()
    return mirror_df.select(
        *RENTAL_CHARGES.key,
        "updated_at",
        "charge_code",
        "currency",
        "amount",
        F.col(LOADED_AT).alias("loaded_at")
    )


def load_health(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES[-2:],
) -> DataFrame:
    """Replay a full load and then incremental ones, and return each table's last run, status and total rows."""
    loader = MirrorLoader(open_warehouse(spark, warehouse_dir), settings)
    for run_index, run_at in enumerate(run_times):
        loader.load(
            ParquetExtracts(spark, data_dir),
            UPSTREAM,
            full=run_index == 0,
            as_of=run_at,
        )
    return loader.log.store_health()


def fx_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
    history_until: date = date(2025, 12, 31),
) -> DataFrame:
    """Land the rate feed, backfill its history, load the rest incrementally, and return the stored rates."""
    loader = RateLoader(open_warehouse(spark, warehouse_dir), settings)
    landing_path = loader.land(ParquetExtracts(spark, data_dir).read(FX_FEED))
    raise_on_failures([loader.load(landing_path, full=True, until=history_until)])
    raise_on_failures([loader.load(landing_path)])
    return loader.rates()


def conform_reservations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cast the latest version of each staged reservation to the target schema, quarantining invalid rows."""
    latest_df = newest(
        ParquetExtracts(spark, data_dir).discover(RESERVATIONS), RESERVATIONS.key
    )
    return conform_table(
        latest_df,
        TYPED_RESERVATION_SCHEMA,
        open_warehouse(spark, warehouse_dir),
        RESERVATIONS.name,
    )
