"""For every fact table and mart: the part of it that a run's changes may affect, and how to derive just that part."""

from collections.abc import Callable, Mapping, Set
from dataclasses import dataclass
from enum import Enum
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.billing import headers, lines, summary
from forecourt.billing.documents import IS_SKEWED_COL, IS_LIVE_COL
from forecourt.commercial import performance
from forecourt.demand import outcomes
from forecourt.dimensions import calendar
from forecourt.fleet import availability, close, close_updates, segments, utilization
from forecourt.functions.columns import any_of
from forecourt.functions.dates import Period, year_start
from forecourt.operators.id_sets import IdSet
from forecourt.operators.intervals import clip
from forecourt.operators.reshape import union_all
from forecourt.operators.spans import Months, collect_month_spans
from forecourt.sources.catalog import (
    EXTRACTS,
    RENTAL_CHARGES,
    RESERVATION_CHARGES,
    TableSpec,
)

Extent = Enum("Extent", "UNAFFECTED WHOLE")
UNAFFECTED, WHOLE = Extent


class Part(NamedTuple):
    """Some rows of a table as they are stored, and the rows that should stand in their place."""

    stored: DataFrame
    fresh: DataFrame


@dataclass(frozen=True)
class UpdateRule:
    """How one table is kept current.

    Attributes:
        affected: Gives the part to replace. Without inputs it is asked in every run, else when one of them changed.
        reads: The tables whose changes it looks at.
        follows: The conditions, such as the business date, whose change it can cope with.
        carried: Columns that the table only carries for its readers. A change to them does not count as one.
        by_month: Whether the table is partitioned by month as well, so that an update can leave other months alone.
    """

    affected: Callable[["MartUpdate"], Part | Extent] = lambda run: WHOLE
    reads: tuple[str, ...] = ()
    follows: Set[str] = frozenset()
    carried: tuple[str, ...] = ()
    by_month: bool = False


# Inputs that carry no time of change, with their keys. A copy of each is kept, to compare it with in the next run.
SNAPSHOT_KEYS = {
    "vehicles": ("vehicle_id",),
    "branches": ("branch_id",),
    "parties": ("party_id",),
    "manual_statuses": ("vehicle_id", "day"),
}

# The snapshots, and the two marts that read no fact, are derived whole.
UPDATE_RULES = {
    **dict.fromkeys((*SNAPSHOT_KEYS, "vehicle_class_decode"), UpdateRule()),
    "daily_fx_rates": UpdateRule(carried=("ranges",)),
}


def _register_rule(*reads: str, **options) -> Callable:
    def register(affected: Callable) -> Callable:
        UPDATE_RULES[affected.__name__] = UpdateRule(affected, reads, **options)
        return affected

    return register


# Facts: the documents that loads have written to, or after a sync their whole id ranges


def _fact(spec: TableSpec, run: "MartUpdate") -> Part | Extent:
    ranges = run.reloaded_ranges(spec)
    if not ranges:
        return WHOLE if ranges is None else UNAFFECTED
    ids = run.reloaded_ids(spec, ranges)
    chosen = F.lit(True) if ids is None else ids.may_hold_or_null(spec.key[0])
    rows = run.source.read(spec, ranges).filter(chosen)
    fresh = run.documents(rows, spec).for_storage() if spec.document else rows
    return Part(run.before(f"fact_{spec.name}", chosen, ranges), fresh)


UPDATE_RULES.update(
    {
        f"fact_{spec.name}": UpdateRule(
            partial(_fact, spec), carried=(IS_LIVE_COL, IS_SKEWED_COL)
        )
        for spec in EXTRACTS
    }
)


# Marts of contracts and lines: the contracts that changed, or that refer to something that did


@_register_rule("fact_rentals", "vehicles", "branches")
def rentals_enriched(run: "MartUpdate") -> Part:
    ids = _affected_contract_ids(
        run,
        {
            "vehicle_id": run.changed_ids("vehicles", "plate"),
            **_renamed_branch_ids(run),
        },
    )
    fresh = headers.enrich_rentals(
        _get_contract_headers(run, ids), run.branches, run.vehicles
    )
    return Part(_read_stored_contracts(run, "rentals_enriched", ids), fresh)


@_register_rule(
    "fact_rentals",
    "fact_reservations",
    "vehicles",
    "branches",
    "parties",
    carried=lines.FILTER_COLUMNS,
)
def contract_360(run: "MartUpdate") -> Part:
    references = {
        "reservation_id": run.changed_ids("fact_reservations"),
        "vehicle_id": run.changed_ids("vehicles", "plate", "brand", "model_name"),
        **dict.fromkeys(
            ("customer_id", "agency_id"),
            run.changed_ids("parties", "party_kind", "party_name"),
        ),
        **_renamed_branch_ids(run),
    }
    ids = _affected_contract_ids(run, references)
    contracts = _get_contract_headers(run, ids)
    fresh = run.described(
        contracts,
        run.rows_of("fact_reservations", IdSet.of(contracts, "reservation_id")),
    )
    return Part(_read_stored_contracts(run, "contract_360", ids), fresh)


@_register_rule("fact_rental_charges", "fact_reservation_charges")
def live_charges(run: "MartUpdate") -> Part:
    rented = run.changed_ids("fact_rental_charges")
    booked = run.changed_ids("fact_reservation_charges")
    is_rental = F.col("document_kind") == "RENTAL"
    chosen = (is_rental & rented.may_hold("document_id")) | (
        ~is_rental & booked.may_hold("document_id")
    )
    fresh = lines.live_charges(
        run.documents_of(RENTAL_CHARGES, rented),
        run.documents_of(RESERVATION_CHARGES, booked),
    )
    return Part(
        run.before("live_charges", chosen, [*rented.ranges, *booked.ranges]), fresh
    )


@_register_rule(
    "fact_rentals",
    "fact_rental_charges",
    "fact_reservation_charges",
    carried=lines.FILTER_COLUMNS,
)
def charge_detail(run: "MartUpdate") -> Part:
    ids = _affected_contract_ids(
        run,
        {"reservation_id": run.changed_ids("fact_reservation_charges")},
        "fact_rental_charges",
    )
    contracts = _get_contract_headers(run, ids)
    booked = run.documents_of(
        RESERVATION_CHARGES, IdSet.of(contracts, "reservation_id")
    )
    fresh = lines.charge_detail(
        run.documents_of(RENTAL_CHARGES, ids), booked, contracts, run.settings.vat_pct
    )
    return Part(_read_stored_contracts(run, "charge_detail", ids), fresh)


@_register_rule(
    "fact_rentals", "charge_detail", "vehicles", carried=summary.PASSTHROUGH_COLUMNS
)
def contract_summary(run: "MartUpdate") -> Part:
    ids = _affected_contract_ids(
        run, {"vehicle_id": run.changed_ids("vehicles", "plate")}, "charge_detail"
    )
    at_counter = run.rows_of("charge_detail", ids).filter(
        F.col("line_source") == lines.COUNTER_LINE_SOURCE
    )
    fresh = summary.contract_summary(
        at_counter, _get_contract_headers(run, ids), run.vehicles
    )
    return Part(_read_stored_contracts(run, "contract_summary", ids), fresh)


def _affected_contract_ids(
    run: "MartUpdate", references: Mapping[str, IdSet], *tables: str
) -> IdSet:
    """The contracts with a changed header, with a changed row in one of the tables, or that refer to given ids."""
    referring = run.fact_rentals.filter(
        any_of(ids.may_hold(column) for column, ids in references.items())
    )
    changed = map(run.changed, ("fact_rentals", *tables))
    return IdSet.of(
        union_all(rows.select("contract_id") for rows in (referring, *changed)),
        "contract_id",
    )


def _renamed_branch_ids(run: "MartUpdate") -> dict[str, IdSet]:
    return dict.fromkeys(
        ("branch_id", "return_branch_id"), run.changed_ids("branches", "branch_name")
    )


def _get_contract_headers(run: "MartUpdate", ids: IdSet) -> DataFrame:
    return headers.prepare_contract_headers(run.rows_of("fact_rentals", ids))


def _read_stored_contracts(run: "MartUpdate", name: str, ids: IdSet) -> DataFrame:
    return run.before(name, ids.may_hold("contract_id"), ids.ranges)


# Marts of branch-days and vehicle-days


@_register_rule(
    "fact_rentals",
    "fact_rental_charges",
    "fact_reservations",
    "vehicles",
    follows={"today"},
    by_month=True,
)
def daily_close(run: "MartUpdate") -> Part | Extent:
    changes = close_updates.CloseChanges(
        rentals=run.changed("fact_rentals", *close.RENTAL_COLUMNS),
        recharged=run.rows_of(
            "fact_rentals",
            run.changed_ids("fact_rental_charges", "amount_local", IS_LIVE_COL),
        ),
        reservations=run.changed(
            "fact_reservations", *close_updates.RESERVATION_COLUMNS
        ),
        vehicles=run.changed("vehicles", *close_updates.VEHICLE_COLUMNS),
        previous_day=run.previous_day("daily_close"),
    )
    if not (
        affected := close_updates.find_affected_months(
            changes, run.vehicles, run.settings
        )
    ):
        return UNAFFECTED

    def revenue_of(contracts: IdSet) -> DataFrame:
        return run.documents_of(RENTAL_CHARGES, contracts).revenue()

    fresh = close_updates.recompute_daily_close(
        affected,
        run.headers,
        run.fact_reservations,
        run.vehicles,
        revenue_of,
        run.settings,
    )
    return Part(
        run.before("daily_close", affected.contains("branch_id", "_month")), fresh
    )


@_register_rule(
    "fact_rentals",
    "fact_reservations",
    "vehicles",
    "manual_statuses",
    follows={"manual_statuses"},
    by_month=True,
)
def availability_grid(run: "MartUpdate") -> Part:
    """The vehicles that changed, had a rental or a status changed, or belong to the pool of a changed booking."""
    period = run.planning_period
    today = run.settings.today
    stay = ("handover_date", "return_date")
    rentals = run.changed(
        "fact_rentals", "vehicle_id", "advisor_id", "reservation_id", *stay
    )
    bookings = run.changed(
        "fact_reservations", "status", "branch_id", "vehicle_class", *stay
    )
    pools = availability.get_open_reservations(bookings, period).selectExpr(
        "branch_id", "vehicle_class AS fleet_class"
    )
    touched = (
        run.changed("vehicles", "in_fleet", "branch_id", "fleet_class"),
        run.changed("manual_statuses"),
        clip(rentals, period, open_until=today),
        run.vehicles.join(pools.distinct(), pools.columns, "left_semi"),
    )
    chosen = IdSet.of(
        union_all(rows.select("vehicle_id") for rows in touched), "vehicle_id"
    ).may_hold("vehicle_id")
    vehicles, on_rent, manual = (
        rows.filter(chosen) for rows in (run.vehicles, run.headers, run.manual_statuses)
    )
    on_rent = clip(on_rent, period, open_until=today)
    fresh = availability.availability_grid(
        vehicles, on_rent, run.fact_reservations, manual, period
    )
    return Part(run.before("availability_grid", chosen), fresh)


# Marts of months and years: the periods in which a changed row counted before, or counts now


@_register_rule("fact_rentals")
def calendar_days(run: "MartUpdate") -> Part:
    months = _changed_handover_months(run, "fact_rentals")
    fresh = calendar.build_calendar_with_handovers(
        _filter_by_handover_month(run.fact_rentals, months), run.settings.calendar
    )
    return Part(
        run.before("calendar_days", months.contains("day")),
        fresh.filter(months.contains("day")),
    )


@_register_rule("contract_summary", follows={"today"})
def advisor_days(run: "MartUpdate") -> Part:
    """A contract's net is spread over its days so far, so on a new day all months of a running contract change."""
    earlier, later = sorted((run.previous_day("advisor_days"), run.settings.today))
    read = (
        "handover_date",
        "return_date",
        "advisor_id",
        "currency",
        "plate",
        "net_usd",
    )
    contracts = run.changed("contract_summary", *read)
    if earlier < later:
        running = clip(run.contract_summary, Period(earlier, later))
        contracts = contracts.unionByName(running.select(*contracts.columns))
    months = Months.around(collect_month_spans(clip(contracts, Period(end=later))))
    on_the_road = run.contract_summary.filter(summary.is_usd() & months.overlaps())
    fresh = performance.advisor_days(on_the_road, run.settings.today)
    chosen = months.contains(_month_start())
    return Part(run.before("advisor_days", chosen), fresh.filter(chosen))


@_register_rule("fact_rentals", "vehicles", follows={"today"})
def monthly_utilization(run: "MartUpdate") -> Part:
    """The other months' stored sums are set against the fleet again, without reading their rentals."""
    months = _changed_handover_months(
        run, "fact_rentals", "branch_id", "vehicle_class", "rental_days"
    )
    stored = run.before("monthly_utilization")
    rented = utilization.aggregate_monthly_rentals(
        _filter_by_handover_month(run.headers, months)
    )
    others = (
        stored.withColumn("month", _month_start())
        .filter(~months.contains("month"))
        .select(*rented.columns)
    )
    return Part(
        stored,
        utilization.compute_utilization_from_rentals(
            rented.unionByName(others), run.vehicles, run.observed
        ),
    )


@_register_rule("fact_rentals", "contract_summary", "vehicles")
def annual_kpis(run: "MartUpdate") -> Part:
    """The other years' stored sums are set against the fleet again, without reading their rentals."""
    rentals = run.changed("fact_rentals", "handover_date", "rental_days")
    contracts = run.changed(
        "contract_summary", "handover_date", "currency", *utilization.AMOUNT_COLUMNS
    )
    years = Months.of(union_all([rentals, contracts]), "handover_date").whole_years()
    stored = run.before("annual_kpis")
    activity = utilization.build_yearly_activity(
        _filter_by_handover_month(run.headers, years),
        _filter_by_handover_month(run.contract_summary, years),
    )
    others = stored.withColumn("year", F.col("period").try_cast("int")).filter(
        ~_in_years(years)
    )
    fresh = utilization.compute_kpis_from_activity(
        activity.unionByName(others.select(*activity.columns)), run.vehicles
    )
    return Part(stored, fresh)


@_register_rule("fact_reservations")
def annual_demand(run: "MartUpdate") -> Part:
    years = _changed_handover_months(
        run, "fact_reservations", "status", "outcome"
    ).whole_years()
    fresh = outcomes.annual_demand(
        _filter_by_handover_month(run.fact_reservations, years)
    )
    return Part(run.before("annual_demand", _in_years(years)), fresh)


@_register_rule("fact_reservations", "branches")
def segment_demand(run: "MartUpdate") -> Part | Extent:
    if run.has_changed("branches"):
        return WHOLE
    years = _changed_handover_months(
        run, "fact_reservations", "branch_id", "vehicle_class", "status", "outcome"
    ).whole_years()
    fresh = outcomes.segment_demand(
        _filter_by_handover_month(run.fact_reservations, years), run.branches
    )
    return Part(run.before("segment_demand", _in_years(years)), fresh)


@_register_rule("fact_rentals", "branches")
def fleet_segments(run: "MartUpdate") -> Part | Extent:
    if run.has_changed("branches"):
        return WHOLE
    years = _changed_handover_months(
        run, "fact_rentals", "vehicle_id", "branch_id", "vehicle_class"
    ).whole_years()
    dominant = segments.dominant_segments(
        _filter_by_handover_month(run.fact_rentals, years), run.branches
    )
    return Part(
        run.before("fleet_segments", _in_years(years)),
        segments.fleet_segments(dominant),
    )


@_register_rule("contract_summary", "fleet_segments", "segment_demand", "branches")
def segment_kpis(run: "MartUpdate") -> Part | Extent:
    if run.has_changed("branches"):
        return WHOLE
    contracts = run.changed("contract_summary").select(
        F.year("handover_date").alias("year")
    )
    yearly = (
        run.changed(name).select("year")
        for name in ("fleet_segments", "segment_demand")
    )
    years = Months.of(union_all([contracts, *yearly]), year_start("year")).whole_years()
    chosen = _in_years(years)
    revenue = segments.segment_revenue(
        _filter_by_handover_month(run.contract_summary, years), run.branches
    )
    fresh = segments.segment_kpis(
        revenue, run.fleet_segments.filter(chosen), run.segment_demand.filter(chosen)
    )
    return Part(run.before("segment_kpis", chosen), fresh)


def _changed_handover_months(run: "MartUpdate", name: str, *columns: str) -> Months:
    return Months.of(run.changed(name, "handover_date", *columns), "handover_date")


def _filter_by_handover_month(rows: DataFrame, months: Months) -> DataFrame:
    return rows.filter(months.contains("handover_date"))


def _in_years(years: Months) -> Column:
    return years.contains(year_start("year"))


def _month_start() -> Column:
    """The first day of a mart's ``month``, which is stored as yyyy-MM."""
    return F.col("month").try_cast("date")
