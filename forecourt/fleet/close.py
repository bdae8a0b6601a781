"""The daily close: handovers, returns, revenue, and rented and available vehicles per branch and day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import Period
from forecourt.functions.money import full_precision_pesos
from forecourt.functions.numbers import clip_lower, zero_if_null, percent, total, totals
from forecourt.operators.intervals import (
    split_by_month,
    clip,
    count_by_day,
    day_mask,
    explode_day_mask,
)
from forecourt.operators.joins import join_copartitioned
from forecourt.operators.reshape import explode_rows, union_all

REVENUE_COLUMNS = ("revenue_local", "live_revenue_local")
RENTAL_COLUMNS = (
    "contract_id",
    "vehicle_id",
    "branch_id",
    "return_branch_id",
    "handover_date",
    "return_date",
)


def daily_close(
    rentals: DataFrame,
    reservations: DataFrame,
    vehicles: DataFrame,
    today: date,
    calendar: Period,
    revenue: DataFrame | None = None,
) -> DataFrame:
    """Return one row per branch and day with any activity. Revenue columns are omitted if `revenue` is None.

    Revenue is attributed to the handover day. ``fleet`` is the current fleet size on every row, and a rented
    vehicle counts toward its current branch. The measures are unioned and aggregated once rather than joined.
    """
    fleet = vehicles.filter("in_fleet").select("vehicle_id", "branch_id")
    revenue_cols = () if revenue is None else REVENUE_COLUMNS
    contracts = (
        rentals
        if revenue is None
        else join_copartitioned(rentals, revenue, "contract_id")
    )
    open_reservations = clip(reservations.filter(F.col("status") == "Open"), calendar)
    measures = [
        _unpivot_movements(contracts, revenue_cols),
        _get_rented_vehicle_days(rentals, fleet, today, calendar),
        count_by_day(open_reservations, ["branch_id"], "pending"),
    ]
    daily_totals = (
        union_all(measures)
        .dropna(subset=["branch_id", "day"])
        .groupBy("branch_id", "day")
        .agg(*totals("handovers", "returns", *revenue_cols, "rented", "pending"))
    )
    idle_count = zero_if_null("count") - F.col("rented")
    return daily_totals.join(
        fleet.groupBy("branch_id").count(), "branch_id", "left"
    ).select(
        "branch_id",
        "day",
        "handovers",
        "returns",
        *[full_precision_pesos(name).alias(name) for name in revenue_cols],
        zero_if_null("count").alias("fleet"),
        "rented",
        "pending",
        *alias_columns(
            available=clip_lower(idle_count, 0),
            available_net=clip_lower(idle_count - F.col("pending"), 0),
        ),
    )


def rank_branches(
    rentals: DataFrame, revenue: DataFrame, vehicles: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return all-time rentals and revenue and current occupancy per branch, including branches with no activity."""
    rental_totals = (
        join_copartitioned(rentals, revenue, "contract_id")
        .groupBy("branch_id")
        .agg(
            F.count("*").alias("rentals"),
            *[
                full_precision_pesos(total(name)).alias(name)
                for name in REVENUE_COLUMNS
            ],
        )
    )
    fleet_counts = (
        vehicles.filter("in_fleet")
        .groupBy("branch_id")
        .agg(
            *alias_columns(
                fleet=F.count("*"), on_rent=F.count_if(F.col("on_rent") == 1)
            )
        )
    )
    return (
        branches.join(rental_totals, "branch_id", "left")
        .join(fleet_counts, "branch_id", "left")
        .select(
            "branch_id",
            "branch_name",
            *[
                zero_if_null(name).alias(name)
                for name in ("rentals", *REVENUE_COLUMNS, "fleet", "on_rent")
            ],
            zero_if_null(percent("on_rent", "fleet")).alias("occupancy_pct"),
        )
    )


def _unpivot_movements(
    contracts: DataFrame, revenue_cols: tuple[str, ...]
) -> DataFrame:
    one, zero = F.lit(1), F.lit(0)
    handover_row = {
        "branch_id": "branch_id",
        "day": "handover_date",
        "handovers": one,
        "returns": zero,
    }
    return_row = {
        "branch_id": "return_branch_id",
        "day": "return_date",
        "handovers": zero,
        "returns": one,
    }
    return contracts.select(
        explode_rows(
            handover_row | {name: name for name in revenue_cols},
            return_row | dict.fromkeys(revenue_cols, zero),
        )
    )


def _get_rented_vehicle_days(
    rentals: DataFrame, fleet: DataFrame, today: date, calendar: Period
) -> DataFrame:
    """Return one row per rented vehicle-day, deduplicating overlapping rentals with a monthly day bitmask."""
    monthly_masks = (
        split_by_month(clip(rentals, calendar, open_until=today))
        .groupBy("vehicle_id", "month")
        .agg(F.bit_or(day_mask()).alias("days"))
    )
    rented_days = explode_day_mask(monthly_masks.join(fleet, "vehicle_id"), "days")
    return rented_days.select("branch_id", "day", F.lit(1).alias("rented"))
