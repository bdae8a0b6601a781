"""Fleet size, revenue and yield per segment. Each vehicle is assigned to the segment where it was rented most often."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.billing.summary import is_usd
from forecourt.dimensions.segments import (
    SEGMENT_KEY,
    SEGMENT_GRAINS,
    filter_finest_grain,
    assign_segments,
)
from forecourt.fleet.utilization import get_service_periods
from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import inclusive_day_count, year_end, year_start
from forecourt.functions.money import sum_cent_columns, round_to_cents
from forecourt.functions.numbers import (
    clip_lower,
    zero_if_null,
    percent,
    safe_divide,
    rounded_ratio,
    total,
    totals,
)
from forecourt.operators.reshape import aggregate_grouping_sets, union_all
from forecourt.operators.versions import first_per_key

_AMOUNT_COLUMNS = ("base_usd", "extras_usd", "net_usd")


def dominant_segments(rentals: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the segment with the most handovers for each vehicle and year."""
    handover_counts = (
        assign_segments(rentals.dropna(subset="vehicle_id"), branches)
        .groupBy("vehicle_id", *SEGMENT_KEY)
        .count()
    )
    order_by = (F.desc("count"), "branch_id", "vehicle_class")
    return first_per_key(handover_counts, ["vehicle_id", "year"], *order_by).drop(
        "count"
    )


def fleet_segments(vehicle_segments: DataFrame) -> DataFrame:
    """Count vehicles per year by dominant segment, with rollups by branch and by class."""
    return aggregate_grouping_sets(
        vehicle_segments,
        SEGMENT_GRAINS,
        F.count("*").alias("vehicles"),
        within=["year"],
    )


def segment_revenue(contracts: DataFrame, branches: DataFrame) -> DataFrame:
    """Aggregate USD contracts per segment. An amount stays null if it is null on every contract in the segment."""
    return (
        assign_segments(contracts.filter(is_usd()), branches)
        .groupBy(*SEGMENT_KEY)
        .agg(
            *alias_columns(rentals=F.count("*"), rented_days=total("rental_days")),
            *[round_to_cents(F.sum(name)).alias(name) for name in _AMOUNT_COLUMNS],
        )
    )


def segment_kpis(revenue: DataFrame, fleet: DataFrame, demand: DataFrame) -> DataFrame:
    """Return revenue, fleet size and lost reservations for each segment that has revenue or vehicles."""
    fleet_sizes = filter_finest_grain(fleet).withColumnRenamed("vehicles", "fleet")
    lost_reservations = filter_finest_grain(demand).select(
        *SEGMENT_KEY, (F.col("reservations") - F.col("served")).alias("lost")
    )
    return (
        revenue.join(fleet_sizes, SEGMENT_KEY, "full")
        .join(lost_reservations, SEGMENT_KEY, "left")
        .select(
            *SEGMENT_KEY,
            *[
                zero_if_null(name).alias(name)
                for name in ("fleet", "rentals", "rented_days", *_AMOUNT_COLUMNS)
            ],
            *alias_columns(
                base_per_day=rounded_ratio("base_usd", "rented_days"),
                net_per_vehicle=rounded_ratio("net_usd", "fleet"),
                lost_reservations=zero_if_null("lost"),
            ),
        )
    )


def compute_segment_yield(
    revenue: DataFrame, vehicle_segments: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compute net revenue per vehicle and occupancy for each branch and class, over the years it had vehicles."""
    service_days = inclusive_day_count(
        F.greatest("in_date", year_start("year")), F.least("out_date", year_end("year"))
    )
    fleet = (
        vehicle_segments.join(
            get_service_periods(vehicles).select("vehicle_id", "in_date", "out_date"),
            "vehicle_id",
            "left",
        )
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.count("*").alias("vehicle_years"),
            total(F.when(F.isnotnull("in_date"), clip_lower(service_days, 0))).alias(
                "fleet_days"
            ),
        )
    )
    segment_totals = (
        fleet.join(revenue, SEGMENT_KEY, "left")
        .groupBy("branch_id", "vehicle_class")
        .agg(
            *totals("vehicle_years", "rented_days", "fleet_days"),
            *sum_cent_columns("net_usd"),
        )
    )
    return segment_totals.withColumns(
        {
            "net_per_vehicle": safe_divide("net_usd", "vehicle_years"),
            "occupancy_pct": percent("rented_days", "fleet_days"),
        }
    )


def build_class_heatmaps(demand: DataFrame, yields: DataFrame) -> DataFrame:
    """Return one heatmap cell for each metric (``figure``), branch and class that has data.

    Classes are not pivoted into columns, since they come from the data and may differ only in case.
    """
    metric_sources = [
        (filter_finest_grain(demand), ["served_pct", "cancel_rate_pct"]),
        (yields, ["net_per_vehicle", "occupancy_pct"]),
    ]
    cells = union_all(
        df.unpivot(["branch_id", "vehicle_class"], metrics, "figure", "value")
        for df, metrics in metric_sources
    )
    return cells.select("figure", "branch_id", "vehicle_class", "value")
