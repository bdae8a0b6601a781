"""Keys and partitioning for every fact table and mart."""

from dataclasses import replace

from forecourt.billing.documents import IS_SKEWED_COL
from forecourt.billing.lines import LINE_KEY
from forecourt.dimensions.segments import SEGMENT_KEY
from forecourt.fleet.overrides import VEHICLE_DAY_KEY
from forecourt.sources import catalog
from forecourt.sources.layout import Layout, ranged

CONTRACT_KEY = ("contract_id",)

FACT_LAYOUTS = {
    "fact_rentals": ranged(catalog.RENTALS.key),
    "fact_reservations": ranged(catalog.RESERVATIONS.key),
    "fact_rental_charges": ranged(
        catalog.RENTAL_CHARGES.key, partition_by=(IS_SKEWED_COL,)
    ),
    "fact_reservation_charges": ranged(
        catalog.RESERVATION_CHARGES.key, partition_by=(IS_SKEWED_COL,)
    ),
}
# Fact tables whose derivation already leaves each bucket's rows in a single task.
CLUSTERED_TABLES = frozenset({"fact_rental_charges", "fact_reservation_charges"})

LAYOUTS = {
    **FACT_LAYOUTS,
    "rentals_enriched": ranged(CONTRACT_KEY),
    "contract_360": ranged(CONTRACT_KEY, sort_by=("branch_id", "handover_date")),
    "contract_summary": ranged(
        CONTRACT_KEY, partition_by=("branch_id",), sort_by=("handover_date",)
    ),
    "charge_detail": ranged(
        (*CONTRACT_KEY, "line_source", *LINE_KEY),
        sort_by=("line_source", "handover_date"),
    ),
    "live_charges": ranged(("document_id", "document_kind", *LINE_KEY)),
    "daily_close": Layout(
        ("branch_id", "day"), partition_by=("branch_id",), sort_by=("day",), thin=True
    ),
    "availability_grid": Layout(
        VEHICLE_DAY_KEY, partition_by=("branch_id",), sort_by=("day",)
    ),
    # These tables stay small because they have one row per day, code, or period and segment.
    "calendar_days": Layout(("day",)),
    "daily_fx_rates": Layout(("day",)),
    "vehicle_class_decode": Layout(("vehicle_class",)),
    "advisor_days": Layout(("month", "advisor_id")),
    "annual_kpis": Layout(("period",)),
    "annual_demand": Layout(("year",)),
    "monthly_utilization": Layout(("month", "branch_id", "vehicle_class")),
    "segment_demand": Layout(("grain", *SEGMENT_KEY)),
    "fleet_segments": Layout(("grain", *SEGMENT_KEY)),
    "segment_kpis": Layout(SEGMENT_KEY),
}


def with_month_partitions(layout: Layout) -> Layout:
    """Add year and month partitions derived from ``day``. Nesting months under years keeps directory listings short."""
    derived = {"_year": "year(day)", "_month": "trunc(day, 'month')"}
    return replace(
        layout, partition_by=(*layout.partition_by, *derived), derived=derived
    )
