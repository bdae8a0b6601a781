"""Yearly and monthly fleet utilization: rented days divided by vehicle-days in service.

All days of a rental are attributed to the period of its handover, so occupancy can exceed 100%.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.billing.summary import is_usd
from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import (
    Period,
    inclusive_day_count,
    month_label,
    month_start,
    year_end,
    year_start,
)
from forecourt.functions.money import sum_cent_columns
from forecourt.functions.numbers import (
    mean,
    rounded_percent,
    rounded_ratio,
    total,
    totals,
)
from forecourt.operators.intervals import split_by_month, clip, covered_days
from forecourt.operators.reshape import matrix, explode_rows, union_all
from forecourt.sources.readers import create_literal_df

# Sentinel that the source system writes for a missing vehicle entry or exit date.
NULL_DATE_SENTINEL = date(1899, 12, 31)

# Contract header columns required by the annual KPIs.
ANNUAL_COLUMNS = (
    "contract_id",
    "handover_date",
    "rental_days",
    "rental_currency",
    "discount",
    "net",
    "vat",
)

AMOUNT_COLUMNS = ("base_usd", "extras_usd", "discount_usd", "net_usd")


def get_service_periods(vehicles: DataFrame) -> DataFrame:
    """Return vehicles with a valid service period. A null ``out_date`` means the vehicle is still in service."""
    cleaned_vehicles = vehicles.withColumns(
        {
            name: F.when(F.col(name) != NULL_DATE_SENTINEL, F.col(name))
            for name in ("in_date", "out_date")
        }
    )
    return cleaned_vehicles.filter(
        F.col("in_date") <= F.coalesce("out_date", "in_date")
    )


def annual_kpis(
    rentals: DataFrame, contracts: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compute fleet size, occupancy and USD revenue for each year with handovers, plus an all-years rollup.

    Capacity is counted through 31 December, even for the current year.
    """
    return compute_kpis_from_activity(
        build_yearly_activity(rentals, contracts), vehicles
    )


def build_yearly_activity(rentals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return partial aggregates that sum to each year's rental count, rented days and USD amounts."""
    year = F.year("handover_date").alias("year")
    yearly_rentals = rentals.groupBy(year).agg(
        *alias_columns(rentals=F.count("*"), rented_days=F.sum("rental_days"))
    )
    return union_all(
        [
            yearly_rentals,
            contracts.filter(is_usd())
            .groupBy(year)
            .agg(*sum_cent_columns(*AMOUNT_COLUMNS)),
        ]
    )


def compute_kpis_from_activity(activity: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute `annual_kpis` from the output of `build_yearly_activity`."""
    yearly_totals = (
        union_all([activity, _build_fleet_change_events(get_service_periods(vehicles))])
        .filter(F.isnotnull("year"))
        .groupBy("year")
        .agg(
            *totals("rentals", "rented_days", "entries", "exits", "days_absent"),
            *sum_cent_columns(*AMOUNT_COLUMNS),
        )
    )
    fleet_size = F.sum(F.col("entries") - F.col("exits")).over(
        Window.orderBy("year")
    ) + F.col("exits")
    capacity = fleet_size * inclusive_day_count(
        year_start("year"), year_end("year")
    ) - F.col("days_absent")
    return _add_all_years_rollup(
        yearly_totals.withColumns({"fleet": fleet_size, "fleet_days": capacity}).filter(
            "rentals > 0"
        )
    )


def filter_kpis_to_period(kpis: DataFrame, period: Period) -> DataFrame:
    """Filter `annual_kpis` output to the years that overlap a period, and recompute the 'ALL' row for them."""
    yearly_kpis = kpis.withColumn("year", F.col("period").try_cast("int"))
    return _add_all_years_rollup(yearly_kpis.filter(period.touches_year("year")))


def _add_all_years_rollup(yearly_totals: DataFrame) -> DataFrame:
    """Add ratios to the yearly totals, plus an 'ALL' row with the peak fleet size and ratios of the grand totals."""
    periods = yearly_totals.withColumn(
        "period", F.explode(F.array(F.col("year").cast("string"), F.lit("ALL")))
    )
    default_rollup_row = create_literal_df(
        yearly_totals.sparkSession,
        [{"period": "ALL", "fleet": 0}],
        "period string, fleet int",
    )
    period_totals = (
        union_all([periods, default_rollup_row])
        .groupBy("period")
        .agg(
            F.max("fleet").alias("fleet"),
            *totals("fleet_days", "rentals", "rented_days"),
            *sum_cent_columns(*AMOUNT_COLUMNS),
        )
    )
    return period_totals.select(
        "period",
        "fleet",
        "fleet_days",
        "rentals",
        "rented_days",
        rounded_percent("rented_days", "fleet_days").alias("occupancy_pct"),
        *AMOUNT_COLUMNS,
        rounded_ratio("net_usd", "rented_days").alias("net_per_day"),
    )


def monthly_utilization(
    rentals: DataFrame, vehicles: DataFrame, observation_period: Period
) -> DataFrame:
    """Compute utilization per month, branch and class, relative to the class's service days across all branches."""
    return compute_utilization_from_rentals(
        aggregate_monthly_rentals(rentals), vehicles, observation_period
    )


def aggregate_monthly_rentals(rentals: DataFrame) -> DataFrame:
    return (
        rentals.dropna(subset=["handover_date", "vehicle_class"])
        .groupBy(
            month_start("handover_date").alias("month"), "branch_id", "vehicle_class"
        )
        .agg(*alias_columns(rentals=F.count("*"), rented_days=F.sum("rental_days")))
    )


def compute_utilization_from_rentals(
    monthly_rentals: DataFrame, vehicles: DataFrame, observation_period: Period
) -> DataFrame:
    """Compute `monthly_utilization` from the output of `aggregate_monthly_rentals`."""
    capacity = (
        split_by_month(
            clip(
                get_service_periods(vehicles), observation_period, "in_date", "out_date"
            )
        )
        .groupBy("month", "vehicle_class")
        .agg(*alias_columns(class_fleet=F.count("*"), class_days=total(covered_days())))
    )
    return monthly_rentals.join(capacity, ["month", "vehicle_class"], "left").select(
        month_label("month").alias("month"),
        "branch_id",
        "vehicle_class",
        "rentals",
        "rented_days",
        "class_fleet",
        "class_days",
        rounded_percent("rented_days", "class_days").alias("utilization_pct"),
    )


def utilization_heatmap(utilization: DataFrame) -> DataFrame:
    """Pivot the unweighted mean of branch utilization into one row per year and class and one column per month."""
    year = F.substring("month", 1, 4).cast("int").alias("year")
    month_columns = {f"{month:02}": f"m{month:02}" for month in range(1, 13)}
    return matrix(
        utilization,
        [year, "vehicle_class"],
        F.substring("month", 6, 2),
        month_columns,
        "utilization_pct",
        mean,
    )


def _build_fleet_change_events(service_periods: DataFrame) -> DataFrame:
    """Emit an entry and an exit event per vehicle, whose running total gives each year's fleet size and capacity.

    ``days_absent`` counts the days of the event's year before the entry or after the exit.
    """

    def build_event(
        date_column: str, entries: int, exits: int, days_absent: Column
    ) -> dict[str, Column]:
        return {
            "year": F.year(date_column),
            "entries": F.lit(entries),
            "exits": F.lit(exits),
            "days_absent": days_absent,
        }

    return service_periods.select(
        explode_rows(
            build_event("in_date", 1, 0, F.dayofyear("in_date") - 1),
            build_event(
                "out_date", 0, 1, F.datediff(year_end(F.year("out_date")), "out_date")
            ),
        )
    )
