"""Advisor and branch performance metrics: revenue rankings, occupied days and monthly targets."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.commercial.revenue import extras_share_pct
from forecourt.dimensions.lookups import join_branch
from forecourt.functions.columns import map_lookup, alias_columns
from forecourt.functions.dates import Period, month_label
from forecourt.functions.money import sum_cent_columns
from forecourt.functions.numbers import (
    clip_lower,
    mean,
    zero_if_null,
    percent,
    safe_divide,
    total,
    totals,
)
from forecourt.functions.text import is_not_blank
from forecourt.operators.intervals import split_by_month, clip, covered_days, day_mask
from forecourt.operators.ordering import with_running_aggregates, sum_of
from forecourt.sources.folders import staged

SECONDS_PER_BLOCK = 24 * 60 * 60


def rank_advisors_by_revenue(contracts: DataFrame) -> DataFrame:
    """Rank advisors by net revenue. ``cumulative_pct`` at rank n is the revenue share of the top n advisors."""
    advisor_totals = staged(
        contracts.filter(F.isnotnull("advisor_id"))
        .groupBy("advisor_id")
        .agg(
            *alias_columns(
                rentals=F.count("*"),
                ticket_usd=zero_if_null(mean("net_usd")),
                rented_days=total("rental_days"),
            ),
            *sum_cent_columns("net_usd", "base_usd", "extras_usd", "discount_usd"),
        )
    )
    ranked = with_running_aggregates(
        advisor_totals,
        [F.desc("net_usd"), "advisor_id"],
        ahead=sum_of(F.lit(1)),
        net_ahead=sum_of("net_usd"),
    )
    total_net = advisor_totals.agg(F.sum("net_usd")).scalar()
    return ranked.select(
        "advisor_id",
        (F.col("ahead") + 1).alias("place"),
        "rentals",
        "net_usd",
        "ticket_usd",
        "base_usd",
        "extras_usd",
        "discount_usd",
        "rented_days",
        extras_share_pct().alias("extras_pct"),
        zero_if_null(percent(F.col("net_ahead") + F.col("net_usd"), total_net)).alias(
            "cumulative_pct"
        ),
    )


def advisor_days(contracts: DataFrame, today: date) -> DataFrame:
    """Compute days on rent by month and advisor, prorating each contract's net revenue over its days to date."""
    net_per_day = safe_divide(zero_if_null("net_usd"), covered_days())
    intervals = _clip_rentals_to_period(contracts, Period(end=today)).withColumn(
        "net_per_day", net_per_day
    )
    monthly = _aggregate_occupancy(
        split_by_month(intervals),
        ["month", "advisor_id"],
        car_days=covered_days(),
        net_usd=F.col("net_per_day") * covered_days(),
    )
    return monthly.select(
        month_label("month").alias("month"),
        "advisor_id",
        "occupied_days",
        "car_days",
        "contracts",
        "plates",
        "net_usd",
    )


def build_monthly_targets(
    branches: DataFrame, default_target: int, target_overrides: Mapping[int, int]
) -> DataFrame:
    """Return each branch's ``target`` in 24-hour blocks, using the default for branches without an override."""
    override = map_lookup(F.col("branch_id").cast("string"), target_overrides, "int")
    return branches.select(
        "branch_id", F.coalesce(override, F.lit(default_target)).alias("target")
    )


def compute_target_attainment(
    contracts: DataFrame, targets: DataFrame, period: Period
) -> DataFrame:
    """Compare the 24-hour blocks sold per month and branch with the target. Partial blocks are rounded up."""
    monthly_intervals = split_by_month(
        _clip_rentals_to_period(contracts.filter(F.isnotnull("handover_at")), period)
    )
    start_date = F.greatest("month", F.lit(period.start).cast("date"))
    end_date_exclusive = F.least(
        F.add_months("month", 1), F.lit(period.end + timedelta(1))
    )
    elapsed = F.least("return_at", _start_of_day(end_date_exclusive)) - F.greatest(
        "handover_at", _start_of_day(start_date)
    )
    blocks = clip_lower(
        F.ceil(elapsed.cast("decimal(20,6)") / SECONDS_PER_BLOCK).cast("bigint"), 1
    )
    monthly = _aggregate_occupancy(
        monthly_intervals, ["month", "branch_id"], blocks=blocks
    )
    network_target = targets.agg(F.sum("target")).scalar()
    return join_branch(monthly, targets, target="target").select(
        month_label("month").alias("month"),
        "branch_id",
        "contracts",
        "occupied_days",
        "blocks",
        *alias_columns(
            target=zero_if_null("target"),
            attainment_pct=zero_if_null(percent("blocks", "target")),
            overall_pct=zero_if_null(
                percent(
                    F.sum("blocks").over(Window.partitionBy("month")), network_target
                )
            ),
        ),
    )


def _clip_rentals_to_period(contracts: DataFrame, period: Period) -> DataFrame:
    return clip(contracts.filter(is_not_blank("plate")), period)


def _aggregate_occupancy(
    monthly_intervals: DataFrame, group_cols: Sequence[str], **measures: Column
) -> DataFrame:
    """Count contracts, plates and distinct plate-days (using a day bitmask per plate), and sum the measures."""
    per_plate = monthly_intervals.groupBy(*group_cols, "plate").agg(
        *alias_columns(days=F.bit_or(day_mask()), contracts=F.count("*")),
        *[F.sum(value).alias(name) for name, value in measures.items()],
    )
    return per_plate.groupBy(*group_cols).agg(
        *alias_columns(occupied_days=F.sum(F.bit_count("days")), plates=F.count("*")),
        *totals("contracts", *measures),
    )


def _start_of_day(day: Column) -> Column:
    return day.cast("timestamp_ntz")
