"""Lifetime revenue and costs per vehicle since it entered service."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import join_vehicle
from forecourt.fleet.utilization import get_service_periods
from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import Period
from forecourt.functions.money import sum_cent_columns, round_to_cents
from forecourt.functions.numbers import percent, safe_divide, totals
from forecourt.operators.intervals import split_by_month, clip, covered_days, day_mask
from forecourt.operators.reshape import union_all
from forecourt.sources.catalog import PLACEHOLDER_VEHICLE_ID

COST_LOG_TYPES = ("incident", "transfer")
RENTAL_COLUMNS = (
    "contract_id",
    "vehicle_id",
    "handover_date",
    "return_date",
    "net_local",
)


def compute_lifetime_costs(
    vehicles: DataFrame, rentals: DataFrame, logs: DataFrame, today: date
) -> DataFrame:
    """Aggregate each vehicle's service days, rentals and revenue to date, and all its incident and transfer costs.

    The placeholder vehicle is excluded.
    """
    period_to_date = Period(end=today)
    vehicles = vehicles.filter(F.col("vehicle_id") != PLACEHOLDER_VEHICLE_ID)
    service_periods = clip(
        get_service_periods(vehicles), period_to_date, "in_date", "out_date"
    )
    started_rentals = rentals.filter(period_to_date.contains("handover_date"))
    cost_cols = {
        f"{log_type}_cost": F.when(F.col("log_kind") == log_type, F.col("cost_local"))
        for log_type in COST_LOG_TYPES
    }
    measures = [
        vehicles.select("vehicle_id"),
        service_periods.select("vehicle_id", covered_days().alias("service_days")),
        started_rentals.select(
            "vehicle_id", *alias_columns(rentals=F.lit(1), revenue_local="net_local")
        ),
        _compute_occupied_days(started_rentals, service_periods),
        logs.filter(F.col("log_kind").isin(*COST_LOG_TYPES)).select(
            "vehicle_id", *alias_columns(**cost_cols)
        ),
    ]
    vehicle_totals = (
        union_all(measures)
        .groupBy("vehicle_id")
        .agg(
            *totals("service_days", "rentals", "occupied_days"),
            *sum_cent_columns("revenue_local", *cost_cols),
        )
    )
    total_cost = F.col("incident_cost") + F.col("transfer_cost")
    return (
        vehicles.select("vehicle_id", "plate")
        .join(vehicle_totals, "vehicle_id")
        .withColumns(
            {
                "margin_local": round_to_cents(F.col("revenue_local") - total_cost),
                "cost_per_day": safe_divide(total_cost, "service_days"),
                "occupancy_pct": percent("occupied_days", "service_days"),
            }
        )
    )


def _compute_occupied_days(rentals: DataFrame, service_periods: DataFrame) -> DataFrame:
    """Count distinct in-service days on rent per vehicle and month. Rentals with no return date are open-ended."""
    clipped_rentals = join_vehicle(
        rentals, service_periods, "first_day", "last_day", how="inner"
    ).withColumns(
        {
            "first_day": F.greatest("first_day", "handover_date"),
            "last_day": F.least("last_day", "return_date"),
        }
    )
    by_month = split_by_month(
        clipped_rentals.filter(F.col("first_day") <= F.col("last_day"))
    ).groupBy("vehicle_id", "month")
    return by_month.agg(F.bit_count(F.bit_or(day_mask())).alias("occupied_days"))
