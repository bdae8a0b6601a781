"""Load official exchange rates from JSON files in the landing zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.exchange.feed import RATE_COLUMNS, parse_feed, get_published_rates
from forecourt.functions.dates import Period, utc_now
from forecourt.ingest.load_log import (
    EMPTY,
    FULL,
    INCREMENTAL,
    LOAD_LOG_TABLE,
    SUCCESS,
    LoadLog,
    LoadResult,
    try_load,
)
from forecourt.ingest.mirrors import LOADED_AT, SOURCE_TABLE, with_lineage
from forecourt.operators.tally import ObservedMetrics
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources.catalog import FX_FEED
from forecourt.sources.layout import Layout
from forecourt.sources.unit_of_work import UnitOfWork
from forecourt.sources.warehouse import Warehouse

RATES_TABLE = "fx_rates"
DELIVERY_PREFIX = "delivery-"
RATE_SCHEMA = f"""valid_from date, valid_to date, rate decimal(14,4), unit string,
    {LOADED_AT} timestamp_ntz, {SOURCE_TABLE} string"""


class RateLoader:
    """Loads exchange rates into a table keyed by ``valid_from`` and quarantines invalid records."""

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS):
        self.warehouse = warehouse
        self.settings = settings
        self.table = warehouse.table(
            f"mirrors/{RATES_TABLE}", Layout(key=("valid_from",))
        )
        self.quarantine = warehouse.table(
            f"quarantine/{FX_FEED.name}", Layout(key=FX_FEED.key)
        )

    def create(self) -> None:
        self.table.ensure(RATE_SCHEMA)

    def rates(self) -> DataFrame:
        return self.table.read().select(*RATE_COLUMNS)

    def land(self, feed_df: DataFrame) -> str:
        """Write the raw bodies and their record numbers to a new landing directory as JSON Lines; return its path."""
        landing_dir = self.warehouse.folder / f"landing/{FX_FEED.name}"
        path = (
            landing_dir / f"{DELIVERY_PREFIX}{landing_dir.next_number(DELIVERY_PREFIX)}"
        ).path
        feed_df.write.json(path)
        return path

    def load(
        self, landing_path: str, full: bool = False, until: date | None = None
    ) -> LoadResult:
        """Upsert the landed rates that start after the latest stored ``valid_from``, and log the load.

        A full load, or any load into an empty table, reads all rates from the configured start date.
        """
        run_at = utc_now()
        with self.warehouse.unit_of_work(LOAD_LOG_TABLE) as work:
            self.create()
            watermark = (
                None if full else self.table.read().agg(F.max("valid_from")).first()[0]
            )
            mode = INCREMENTAL if watermark else FULL
            period = Period(
                watermark + timedelta(1) if watermark else self.settings.rates_from,
                until,
            )
            result = try_load(
                RATES_TABLE,
                mode,
                lambda: self._store(landing_path, period, mode, run_at, work),
            )
            LoadLog(self.warehouse).record([result], run_at, work)
        return result

    def _store(
        self,
        landing_path: str,
        period: Period,
        mode: str,
        run_at: datetime,
        work: UnitOfWork,
    ) -> LoadResult:
        reader = self.warehouse.spark.read.schema(FX_FEED.schema).option(
            "mode", "FAILFAST"
        )
        parsed_df = parse_feed(reader.json(landing_path))
        self.quarantine.upsert(
            parsed_df.filter(F.isnotnull("fault")).select("record_no", "body", "fault"),
            work,
        )
        metrics = ObservedMetrics(
            rows=F.count("*"), mark=F.max("valid_from").cast("timestamp_ntz")
        )
        self.table.upsert(
            metrics.on(
                with_lineage(
                    get_published_rates(parsed_df, period), FX_FEED.name, run_at
                )
            ),
            work,
        )
        row_count = metrics.get("rows", 0)
        return LoadResult(
            RATES_TABLE,
            mode,
            SUCCESS if row_count else EMPTY,
            row_count,
            metrics.get("mark"),
        )
