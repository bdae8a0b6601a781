"""Fact table and mart definitions, and their lineage.

A `Model` exposes lazy DataFrames. Materialized marts are read from the warehouse and all others are
computed on demand, so the same report runs on raw extracts and on a built warehouse.
"""

from collections.abc import Callable, Collection, Iterable
from concurrent.futures import Future
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.billing import headers, lines, summary
from forecourt.billing.documents import BucketedDocuments, ChargeDocuments
from forecourt.billing.subset import ContractSubset
from forecourt.commercial import performance
from forecourt.demand import outcomes
from forecourt.dimensions import calendar, codes
from forecourt.dimensions.lookups import join_vehicle
from forecourt.exchange import feed, rates
from forecourt.fleet import availability, close, overrides, segments, utilization
from forecourt.functions.dates import Period
from forecourt.ingest.mirrors import LINEAGE_COLUMNS, Mirror
from forecourt.ingest.rate_feed import RateLoader
from forecourt.invoicing.book import InvoiceBook
from forecourt.operations.logbook import Logbook
from forecourt.operators.heavy_hitters import HeavyHitters
from forecourt.operators.id_sets import IdSet
from forecourt.operators.intervals import clip
from forecourt.operators.joins import salted_join
from forecourt.operators.parallel import run_concurrently
from forecourt.operators.reuse import shared
from forecourt.operators.versions import newest
from forecourt.plans.layouts import FACT_LAYOUTS, CLUSTERED_TABLES, LAYOUTS
from forecourt.selection import SELECT_ALL, Selection
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources import catalog
from forecourt.sources.catalog import TableSpec
from forecourt.sources.folders import staged
from forecourt.sources.journal import Journal
from forecourt.sources.layout import DEFAULT_LAYOUT, Layout
from forecourt.sources.readers import ParquetExtracts, Source, create_literal_df
from forecourt.sources.unit_of_work import UnitOfWork
from forecourt.sources.warehouse import Table, Warehouse, open_warehouse

MARTS_DIR = "marts"

# Column of incrementally updated marts: the last run that inserted the row or changed its values.
CHANGED_RUN = "changed_run"

# The settings that each mart's rows depend on. Their values are saved in the table properties.
SETTINGS_BY_MART = {
    "advisor_days": ("today",),
    "availability_grid": ("today",),
    "calendar_days": ("calendar",),
    "charge_detail": ("vat_pct",),
    "daily_close": ("today", "calendar"),
    "daily_fx_rates": ("calendar", "rates_from"),
    "monthly_utilization": ("today", "calendar"),
}

# Maps each fact table and mart name to the function that computes it.
DERIVATIONS: dict[str, Callable[["Model"], DataFrame]] = {}


def mart(derive: Callable[["Model"], DataFrame]) -> property:
    """Register a model table as a property that reads it from storage if materialized and computes it otherwise."""
    name = derive.__name__
    DERIVATIONS[name] = derive
    return property(
        lambda model: model.read_stored(name) if name in model.stored else derive(model)
    )


class Model:
    """The analytical model over one set of source tables.

    Args:
        spark: The Spark session.
        source: The reader for the source tables.
        settings: The business parameters.
        warehouse: Optional storage for marts, loaded exchange rates and manual status overrides.
        stored: Names of the marts to read from the warehouse instead of computing them.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        settings: Settings = DEFAULT_SETTINGS,
        warehouse: Warehouse | None = None,
        stored: Iterable[str] = (),
    ):
        self.spark = spark
        self.source = source
        self.settings = settings
        self.warehouse = warehouse
        self.stored = set(stored)
        self.work: UnitOfWork | None = None
        self._writes: dict[str, Future[DataFrame]] = {}
        self._charge_extracts: dict[TableSpec, ChargeDocuments] = {}
        self._charge_facts: dict[TableSpec, ChargeDocuments] = {}

    @cached_property
    def output(self) -> Warehouse:
        """The model's warehouse, or a temporary one if it has none."""
        return self.warehouse or open_warehouse(self.spark, None)

    def build(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Materialize the named marts that this model does not yet read from storage, overwriting any earlier build.

        The writes share one unit of work, so if any of them fails, all marts keep their previous rows.
        """
        if pending := [name for name in names if name not in self.stored]:
            with self.output.unit_of_work(MARTS_DIR) as work:
                self.stage(pending, work)
            self.work, self._writes, self._charge_facts = None, {}, {}
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, partial(self.read_stored, by_bucket=False), list(names)
                ),
            )
        )

    def stage(self, names: Collection[str], work: UnitOfWork) -> None:
        """Stage the marts concurrently. Each blocks on the marts it reads, which enforces dependency order."""
        self.work = work
        self._writes.update({name: Future() for name in names})
        self.stored.update(names)

        def write_mart(name: str) -> None:
            try:
                self._writes[name].set_result(self._store(name).drop(CHANGED_RUN))
            except BaseException as error:
                self._writes[name].set_exception(error)
                raise

        run_concurrently(self.spark, write_mart, list(names))

    def store(self, name: str) -> DataFrame:
        return self.build([name])[name]

    def wait_for(self, name: str) -> None:
        if name in self._writes:
            self._writes[name].result()

    def read_stored(self, name: str, by_bucket: bool = True) -> DataFrame:
        if name in self._writes:
            return self._writes[name].result()
        return self.mart_table(name).read(by_bucket=by_bucket).drop(CHANGED_RUN)

    def rows_of(self, name: str, ids: IdSet) -> DataFrame:
        """Read a materialized table, filtered to the given values of the ID column it is range-partitioned by."""
        self.wait_for(name)
        table = self.mart_table(name)
        return table.read(
            ids.may_hold(table.layout.range_of), ranges=ids.ranges, after=self.work
        ).drop(CHANGED_RUN)

    def fits_stored(self, name: str) -> bool:
        """Return whether a materialized mart was built with the same build conditions that this model would use."""
        return self.mart_table(name).properties().get("conditions") == self.conditions(
            name
        )

    def conditions(self, name: str) -> dict[str, str]:
        conditions = {
            setting: str(getattr(self.settings, setting))
            for setting in SETTINGS_BY_MART.get(name, ())
        }
        if name == "availability_grid":
            conditions["manual_statuses"] = str(
                overrides.StatusOverrideStore(self.output).table.version()
            )
        return conditions

    def mart_table(self, name: str) -> Table:
        """Return a mart's table. Facts get one bucket per shuffle partition, so joins need not shuffle them."""
        num_buckets = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            if name in FACT_LAYOUTS
            else 0
        )
        return self.output.table(
            f"{MARTS_DIR}/{name}", replace(LAYOUTS[name], buckets=num_buckets)
        )

    def store_report(
        self, name: str, df: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> DataFrame:
        return self.output.table(f"reports/{name}", layout).replace(df)

    def _store(self, name: str) -> DataFrame:
        table = self.mart_table(name)
        written_df = table.replace(
            DERIVATIONS[name](self), self.work, gathered=name in CLUSTERED_TABLES
        )
        table.set_properties(self.work, conditions=self.conditions(name))
        return (
            table.read(after=self.work, by_bucket=True)
            if name in FACT_LAYOUTS
            else written_df
        )

    # Master data and manually entered tables

    @property
    def branches(self) -> DataFrame:
        return self.source.read(catalog.BRANCHES)

    @property
    def vehicles(self) -> DataFrame:
        return self.source.read(catalog.VEHICLES)

    @property
    def parties(self) -> DataFrame:
        return self.source.read(catalog.PARTIES)

    @property
    def rate_plans(self) -> DataFrame:
        return self.source.read(catalog.RATE_PLANS)

    @property
    def invoices(self) -> DataFrame:
        return self.source.read(catalog.INVOICES)

    @property
    def form_posts(self) -> DataFrame:
        return self.source.read(catalog.FORM_POSTS)

    @property
    def ops_logs(self) -> DataFrame:
        return self.source.read(catalog.OPS_LOGS)

    # Facts: the latest version of each row in the four extracts

    @mart
    def fact_rentals(self) -> DataFrame:
        return self._current(catalog.RENTALS)

    @mart
    def fact_reservations(self) -> DataFrame:
        return self._current(catalog.RESERVATIONS)

    @mart
    def fact_rental_charges(self) -> DataFrame:
        return self._delivered(catalog.RENTAL_CHARGES).for_storage()

    @mart
    def fact_reservation_charges(self) -> DataFrame:
        return self._delivered(catalog.RESERVATION_CHARGES).for_storage()

    def _current(self, spec: TableSpec) -> DataFrame:
        """Return the latest row per key. Header mirrors are already deduplicated, so only extracts need the shuffle."""
        df = self.source.read(spec)
        return df if isinstance(self.source, WarehouseSource) else newest(df, spec.key)

    # Dimensions

    @mart
    def calendar_days(self) -> DataFrame:
        return calendar.build_calendar_with_handovers(
            self.fact_rentals, self.settings.calendar
        )

    @mart
    def vehicle_class_decode(self) -> DataFrame:
        read_codes = (
            self.source.codes
            if isinstance(self.source, WarehouseSource)
            else self.source.read
        )
        return codes.decode_vehicle_classes(
            read_codes(catalog.RENTALS), read_codes(catalog.RESERVATIONS), self.vehicles
        )

    @mart
    def daily_fx_rates(self) -> DataFrame:
        if self.warehouse and (loader := RateLoader(self.warehouse)).table.exists():
            published_rates = loader.rates()
        else:
            records = feed.parse_feed(self.source.read(catalog.FX_FEED))
            published_rates = feed.get_published_rates(
                records, Period(self.settings.rates_from)
            )
        return rates.daily_rates(published_rates, self.settings.calendar)

    # Billing

    @property
    def headers(self) -> DataFrame:
        return headers.prepare_contract_headers(self.fact_rentals)

    def headers_once(self, *columns: str) -> DataFrame:
        """Select header columns that a query reads twice. Materialized headers are cheaper to rescan than to share."""
        headers_df = self.headers.select(*columns)
        return headers_df if "fact_rentals" in self.stored else shared(headers_df)

    @property
    def rental_charges(self) -> ChargeDocuments:
        return self._all_documents(catalog.RENTAL_CHARGES)

    @property
    def reservation_charges(self) -> ChargeDocuments:
        return self._all_documents(catalog.RESERVATION_CHARGES)

    def _all_documents(self, spec: TableSpec) -> ChargeDocuments:
        fact_name = f"fact_{spec.name}"
        if fact_name not in self.stored:
            return self._delivered(spec)
        if spec not in self._charge_facts:
            bucketed_df = self.read_stored(fact_name)
            df = self.mart_table(fact_name).read(after=self.work).drop(CHANGED_RUN)
            skew_args = self.settings.crowded_above, self._lengths(spec)
            self._charge_facts[spec] = BucketedDocuments(
                df, bucketed_df, spec, *skew_args
            )
        return self._charge_facts[spec]

    def _delivered(self, spec: TableSpec) -> ChargeDocuments:
        """Return a source table's charge documents, memoized per table so that skew detection runs only once."""
        if spec not in self._charge_extracts:
            self._charge_extracts[spec] = self.documents(self.source.read(spec), spec)
        return self._charge_extracts[spec]

    def documents(self, df: DataFrame, spec: TableSpec) -> ChargeDocuments:
        """Wrap some or all of a charge table's documents in a `ChargeDocuments`."""
        return ChargeDocuments(
            df, spec, self.settings.crowded_above, self._lengths(spec)
        )

    def _lengths(self, spec: TableSpec) -> HeavyHitters | None:
        return (
            self.frequent(spec, spec.document)
            if isinstance(self.source, WarehouseSource)
            else None
        )

    @mart
    def rentals_enriched(self) -> DataFrame:
        return headers.enrich_rentals(self.headers, self.branches, self.vehicles)

    def described(
        self, contracts: DataFrame, reservations: DataFrame | None = None
    ) -> DataFrame:
        """Enrich contract headers with reservation, vehicle, branch and party attributes.

        If given, `reservations` must include every reservation that the headers reference.
        """
        reservations = self.fact_reservations if reservations is None else reservations
        get_heavy_hitters = partial(self.frequent, catalog.RENTALS)
        return headers.enrich_contracts(
            contracts,
            reservations,
            self.vehicles,
            self.branches,
            self.parties,
            get_heavy_hitters,
        )

    def frequent(self, spec: TableSpec, column: str) -> HeavyHitters:
        """Return a source column's most frequent values, from load-time statistics if mirrored, else from a scan."""
        if isinstance(self.source, WarehouseSource):
            return Mirror(self.source.warehouse, spec).frequent(column)
        return HeavyHitters.of(self.source.read(spec), column)

    @mart
    def contract_360(self) -> DataFrame:
        return self.described(self.headers).select(
            *headers.DESCRIPTION_COLUMNS, "branch_id", "handover_date"
        )

    @mart
    def live_charges(self) -> DataFrame:
        return lines.live_charges(self.rental_charges, self.reservation_charges)

    @mart
    def charge_detail(self) -> DataFrame:
        return lines.charge_detail(
            self.rental_charges,
            self.reservation_charges,
            self.headers,
            self.settings.vat_pct,
        )

    def split_lines(
        self, selection: Selection, contracts: DataFrame, *columns: str
    ) -> DataFrame:
        """Return the live charge lines of the selected contracts, with their prepaid split and the given columns."""
        if "charge_detail" not in self.stored:
            return self._split(
                contracts.select("contract_id", "reservation_id", *columns), "inner"
            )
        candidate_lines = Selection(selection.period, selection.branches).apply(
            self._stored_split()
        )
        selected_contracts = contracts.select("contract_id", *columns)
        return salted_join(
            candidate_lines.drop(*columns),
            selected_contracts,
            "contract_id",
            "inner",
            spread_by="serial_no",
        )

    def _split(self, contracts: DataFrame, how: str) -> DataFrame:
        joined_df = lines.join_reservation_charges(
            self.rental_charges, self.reservation_charges, contracts, how
        )
        return lines.add_usd_payment_split(joined_df)

    def _stored_split(self) -> DataFrame:
        return self.charge_detail.filter(
            F.col("line_source") == lines.COUNTER_LINE_SOURCE
        )

    @mart
    def contract_summary(self) -> DataFrame:
        contracts = self.headers_once(*summary.HEADER_COLUMNS)
        if "charge_detail" in self.stored:
            split_lines = self._stored_split()
        else:
            split_lines = self._split(
                contracts.select("contract_id", "reservation_id"), "left"
            )
        return summary.contract_summary(split_lines, contracts, self.vehicles)

    def contracts_with_lines(
        self, selection: Selection, *columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the selected `contracts` with plates and their `split_lines`, deduplicating each extract only once."""
        if "contract_summary" in self.stored:
            contracts = selection.apply(self.contract_summary)
            return contracts, self.split_lines(selection, contracts, *columns)
        selected_headers = selection.apply(self.headers).select(*summary.HEADER_COLUMNS)
        contracts = staged(join_vehicle(selected_headers, self.vehicles, "plate"))
        split_lines = staged(
            self.split_lines(selection, contracts, *columns).select(
                *lines.SPLIT_COLUMNS, *columns
            )
        )
        return summary.aggregate_contract_totals(split_lines, contracts), split_lines

    def contracts_among(self, df: DataFrame) -> DataFrame:
        """Return a superset of the `contracts` whose ``contract_id`` is in `df`, skipping other contracts' lines."""
        ids = IdSet.of(df, "contract_id")
        if "contract_summary" in self.stored:
            return self.rows_of("contract_summary", ids)
        return ContractSubset(ids, self._read_near, self.settings).totals()

    def rentals_among(self, df: DataFrame) -> DataFrame:
        """Return a superset of the current rentals whose ``contract_id`` is in `df`."""
        ids = IdSet.of(df, "contract_id")
        return newest(
            self._read_near(catalog.RENTALS, ids).filter(ids.may_hold("contract_id")),
            catalog.RENTALS.key,
        )

    def _read_near(self, spec: TableSpec, ids: IdSet) -> DataFrame:
        is_range_partitioned = isinstance(self.source, WarehouseSource)
        return (
            self.source.read(spec, ids.ranges)
            if is_range_partitioned
            else self.source.read(spec)
        )

    def contracts(self, plates: bool = False) -> DataFrame:
        """Return the contract summary for reports that do not need the prepaid split, which is expensive to compute."""
        if "contract_summary" in self.stored:
            return self.contract_summary
        totals = summary.contract_totals(self.rental_charges, self.headers)
        return join_vehicle(totals, self.vehicles, "plate") if plates else totals

    def dollar_contracts(self, selection: Selection, plates: bool = False) -> DataFrame:
        return selection.apply(self.contracts(plates).filter(summary.is_usd()))

    def billable_contracts(self, selection: Selection) -> DataFrame:
        return self.dollar_contracts(selection, plates=True).filter(
            summary.is_billable()
        )

    @mart
    def advisor_days(self) -> DataFrame:
        return performance.advisor_days(
            self.dollar_contracts(SELECT_ALL, plates=True), self.settings.today
        )

    # Fleet

    @property
    def observed(self) -> Period:
        """The period from the start of the calendar to the business date."""
        return Period(self.settings.calendar.start, self.settings.today)

    @mart
    def daily_close(self) -> DataFrame:
        return self._close(self.rental_charges.revenue())

    @property
    def daily_activity(self) -> DataFrame:
        """The daily close for reports that do not need revenue."""
        return self.daily_close if "daily_close" in self.stored else self._close(None)

    def _close(self, revenue: DataFrame | None) -> DataFrame:
        today = self.settings.today
        calendar_period = self.settings.calendar
        rentals = self.headers_once(*close.RENTAL_COLUMNS)
        return close.daily_close(
            rentals,
            self.fact_reservations,
            self.vehicles,
            today,
            calendar_period,
            revenue,
        )

    @property
    def planning_period(self) -> Period:
        """The period covering the previous, current and next month."""
        return Period.months_around(self.settings.today, 1)

    @mart
    def availability_grid(self) -> DataFrame:
        return self.availability(self.planning_period)

    @property
    def manual_statuses(self) -> DataFrame:
        return self._manual_statuses(self.planning_period)

    def _manual_statuses(self, period: Period) -> DataFrame:
        posts, stored_overrides = self.form_posts, None
        if (
            self.warehouse
            and (
                override_store := overrides.StatusOverrideStore(self.warehouse)
            ).table.exists()
        ):
            posts = override_store.journal.unseen(posts)
            stored_overrides = override_store.table.read()
        return overrides.resolve_statuses_in_period(
            period,
            overrides.validate_status_posts(posts, self.vehicles),
            stored_overrides,
        )

    def availability(self, period: Period) -> DataFrame:
        """Build the availability grid for any period, applying the current manual status overrides."""
        manual_statuses = self._manual_statuses(period)
        rentals = clip(self.headers, period, open_until=self.settings.today)
        return availability.availability_grid(
            self.vehicles, rentals, self.fact_reservations, manual_statuses, period
        )

    @mart
    def annual_kpis(self) -> DataFrame:
        rentals = self.headers_once(*utilization.ANNUAL_COLUMNS)
        if "contract_summary" in self.stored:
            return utilization.annual_kpis(
                rentals, self.contract_summary, self.vehicles
            )
        return utilization.annual_kpis(
            rentals,
            summary.contract_totals(self.rental_charges, rentals),
            self.vehicles,
        )

    @mart
    def monthly_utilization(self) -> DataFrame:
        return utilization.monthly_utilization(
            self.fact_rentals, self.vehicles, self.observed
        )

    @property
    def dominant_segments(self) -> DataFrame:
        return segments.dominant_segments(self.fact_rentals, self.branches)

    @property
    def segment_revenue(self) -> DataFrame:
        return segments.segment_revenue(self.contracts(), self.branches)

    @mart
    def fleet_segments(self) -> DataFrame:
        return segments.fleet_segments(self.dominant_segments)

    @mart
    def segment_kpis(self) -> DataFrame:
        return segments.segment_kpis(
            self.segment_revenue, self.fleet_segments, self.segment_demand
        )

    # Demand

    @mart
    def annual_demand(self) -> DataFrame:
        return outcomes.annual_demand(self.fact_reservations)

    @mart
    def segment_demand(self) -> DataFrame:
        return outcomes.segment_demand(self.fact_reservations, self.branches)


class WarehouseSource:
    """A source backed by a warehouse's own tables: its mirrors, invoices and operations logs."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def read(self, spec: TableSpec, ranges: Collection[int] | None = None) -> DataFrame:
        """Read a table. For a mirrored extract, `ranges` limits the read to those ID ranges."""
        if spec is catalog.INVOICES:
            invoice_store = InvoiceBook(self.warehouse)
            _require_loaded(invoice_store.deliveries, spec)
            return invoice_store.table.read()
        if spec is catalog.OPS_LOGS:
            logbook = Logbook(self.warehouse)
            _require_loaded(logbook.receipts, spec)
            return logbook.entries()
        return Mirror(self.warehouse, spec).read(ranges=ranges).drop(*LINEAGE_COLUMNS)

    discover = read

    def codes(self, spec: TableSpec) -> DataFrame:
        """Return every value ever ingested for a table's code column, including those no longer in its current rows."""
        rows = ({spec.coded: code} for code in Mirror(self.warehouse, spec).codes())
        return create_literal_df(self.warehouse.spark, rows, f"{spec.coded} string")


def _require_loaded(journal: Journal, spec: TableSpec) -> None:
    """Raise if the table was never loaded. It would otherwise read as empty and make reports silently wrong."""
    if not journal.table.exists():
        raise FileNotFoundError(
            f"{spec.name} was never taken into this warehouse: run 'refresh' or 'desk'"
        )


def list_stored_marts(warehouse: Warehouse) -> set[str]:
    return DERIVATIONS.keys() & (warehouse.folder / MARTS_DIR).names()


def build_warehouse_model(
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    stale_marts: Iterable[str] = (),
) -> Model:
    """Create a model over a warehouse's own tables.

    The `stale_marts` are recomputed instead of read from storage, as are marts that were built with different
    settings or before the latest manual status override.
    """
    model = Model(warehouse.spark, WarehouseSource(warehouse), settings, warehouse)
    model.stored.update(
        filter(model.fits_stored, list_stored_marts(warehouse) - set(stale_marts))
    )
    return model


def open_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> Model:
    """Open a model over a built warehouse, or over a directory of extracts with output going to `warehouse_dir`."""
    data_dir_warehouse = Warehouse(spark, data_dir)
    if (data_dir_warehouse.folder / "mirrors").exists():
        return build_warehouse_model(data_dir_warehouse, settings)
    warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None
    return Model(spark, ParquetExtracts(spark, data_dir), settings, warehouse)
