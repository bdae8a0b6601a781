"""Build the daily exchange rate table and join its rates to fact tables.

The table has at most one row per calendar day, so it is always safe to broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column, alias_columns
from forecourt.functions.dates import Period
from forecourt.functions.money import round_to_pesos, to_pesos
from forecourt.operators.intervals import explode_days, clip


def daily_rates(rates: DataFrame, calendar: Period) -> DataFrame:
    """Return one rate per day covered by a validity range, without filling gaps.

    Where ranges overlap, the one with the latest start is used. ``ranges`` counts the ranges covering the day.
    """
    rate_days = explode_days(clip(rates, calendar, "valid_from", "valid_to"))
    latest_per_day = rate_days.groupBy("day").agg(
        *alias_columns(
            rate=F.max_by("rate", "valid_from"),
            valid_from=F.max("valid_from"),
            ranges=F.count("*"),
        )
    )
    is_first_day = F.col("day") == F.col("valid_from")
    return latest_per_day.select(
        "day", "rate", "valid_from", is_first_day.alias("first_day"), "ranges"
    )


def find_overlapping_rate_days(rates_by_day: DataFrame) -> DataFrame:
    """Return the days covered by more than one validity range, with the selected rate."""
    return rates_by_day.filter(F.col("ranges") > 1).select(
        "day", "ranges", "rate", "valid_from"
    )


def require_one_rate_per_day(rates_by_day: DataFrame) -> None:
    """Raise ValueError on a duplicate day, which would duplicate every contract joined to that day's rate."""
    duplicate = rates_by_day.groupBy("day").count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"The daily rate table has {duplicate['count']} rows for {duplicate['day']}"
        )


def join_rate(
    df: DataFrame, rates_by_day: DataFrame, day_col: str = "handover_date"
) -> DataFrame:
    """Add the ``rate`` for each row's day, or null if that day has no rate."""
    return df.join(
        F.broadcast(rates_by_day.select(F.col("day").alias(day_col), "rate")),
        day_col,
        "left",
    )


def join_rate_or_latest(
    df: DataFrame, rates_by_day: DataFrame, day_col: str = "handover_date"
) -> DataFrame:
    """Like `join_rate`, but fall back to the latest rate in the whole table for days without a rate."""
    latest_rate = rates_by_day.agg(F.max_by("rate", "day")).scalar()
    return join_rate(df, rates_by_day, day_col).withColumn(
        "rate", F.coalesce("rate", latest_rate)
    )


def join_rate_as_of(
    df: DataFrame, rates_by_day: DataFrame, day_col: str, calendar: Period
) -> DataFrame:
    """Add the latest ``rate`` on or before each row's day, along with its ``rate_day``.

    Forward-filling the small rate table turns the as-of join into a broadcast lookup.
    """
    valid_until = F.date_sub(F.lead("day").over(Window.orderBy("day")), 1)
    rate_ranges = rates_by_day.select(
        "rate", *alias_columns(rate_day="day", holds_until=valid_until)
    )
    filled_rates = explode_days(
        clip(rate_ranges, calendar, "rate_day", "holds_until")
    ).select(F.col("day").alias("_as_of"), "rate_day", "rate")
    as_of = F.when(F.col(day_col) > calendar.end, calendar.end).otherwise(
        F.col(day_col)
    )
    return df.join(F.broadcast(filled_rates), as_of == F.col("_as_of"), "left").drop(
        "_as_of"
    )


def local_day(utc_time: ColumnOrName, utc_offset_hours: int) -> Column:
    """Convert a UTC wall-clock time to a local date, regardless of the session time zone."""
    return (
        as_column(utc_time) + F.make_dt_interval(hours=F.lit(utc_offset_hours))
    ).cast("date")


def compute_rate_variance(contracts: DataFrame, rates_by_day: DataFrame) -> DataFrame:
    """Compare each contract's net amount at the official rate with its net amount at the source system's rate."""
    source_pesos = round_to_pesos("net_local")
    return join_rate(contracts, rates_by_day).select(
        "contract_id",
        "handover_date",
        "net_usd",
        *alias_columns(
            official_rate="rate",
            official_cop=to_pesos("net_usd"),
            source_cop=source_pesos,
            variance_cop=round_to_pesos(
                F.col("net_usd") * F.col("rate") - source_pesos
            ),
        ),
    )
