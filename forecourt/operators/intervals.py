"""Aggregate date ranges without joining to a calendar table.

`clip` adds the inclusive ``first_day`` and ``last_day`` columns that the other functions read.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import Period, inclusive_day_count, month_start


def clip(
    df: DataFrame,
    period: Period,
    start: str = "handover_date",
    end: str = "return_date",
    open_until: date | None = None,
) -> DataFrame:
    """Clip each row's date range to `period`, which must have an end, and drop rows that do not overlap it.

    An open-ended range runs to `open_until` if given, otherwise to the end of the period. Ranges with a null
    start, or that end before they start, are dropped.
    """
    first_day = F.greatest(start, F.lit(period.start)) if period.start else F.col(start)
    last_day = F.least(
        F.coalesce(end, F.lit(open_until or period.end)), F.lit(period.end)
    )
    # These simple predicates can be pushed down to the scan, unlike the filter on the clipped dates.
    may_overlap = Period(end=period.end).contains(start) & (
        F.isnull(end) | Period(period.start).contains(end)
    )
    clipped = df.filter(may_overlap).withColumns(
        {"first_day": first_day, "last_day": last_day}
    )
    return clipped.filter(F.col("first_day") <= F.col("last_day"))


def covered_days() -> Column:
    return inclusive_day_count("first_day", "last_day")


def explode_days(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``day``."""
    return ranges.withColumn(
        "day", F.explode(F.sequence("first_day", "last_day"))
    ).drop("first_day", "last_day")


def split_by_month(ranges: DataFrame) -> DataFrame:
    """Split each range into one row per overlapping ``month`` (given as its first day), clipped to that month."""
    month_diff = (
        (F.year("last_day") - F.year("first_day")) * 12
        + F.month("last_day")
        - F.month("first_day")
    )
    with_offset = ranges.withColumn(
        "month", F.explode(F.sequence(F.lit(0), month_diff))
    )
    with_month = with_offset.withColumn(
        "month", F.add_months(month_start("first_day"), "month")
    )
    return with_month.withColumns(
        {
            "first_day": F.greatest("first_day", "month"),
            "last_day": F.least("last_day", F.last_day("month")),
        }
    )


def day_mask() -> Column:
    """Encode the days of a `split_by_month` row as a bitmask, with the lowest bit for the first of the month.

    ``bit_or`` merges overlapping ranges and ``bit_count`` counts their distinct days. This is exact and supports
    partial aggregation, whereas a distinct count would shuffle one row per covered day.
    """
    unshifted_mask = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), covered_days()) - 1
    )
    return F.call_function("shiftleft", unshifted_mask, F.dayofmonth("first_day") - 1)


def explode_day_mask(monthly_df: DataFrame, mask_col: str) -> DataFrame:
    """Explode each month's bitmask into one row per ``day`` whose bit is set."""
    offsets = monthly_df.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(30))))
    return offsets.filter(F.getbit(mask_col, "day") == 1).withColumn(
        "day", F.date_add("month", "day")
    )


def count_by_day(ranges: DataFrame, by: Sequence[str], output_col: str) -> DataFrame:
    """Count the ranges covering each ``day`` per group, omitting days with a count of zero.

    Each range emits +1 on its first day and -1 after its last, regardless of its length. These deltas
    are summed per day before the running total, so a group's window holds at most one row per day.
    """
    deltas = F.array(
        F.struct(*alias_columns(since="first_day", step=F.lit(1))),
        F.struct(*alias_columns(since=F.date_add("last_day", 1), step=F.lit(-1))),
    )
    daily_deltas = (
        ranges.select(*by, F.inline(deltas))
        .groupBy(*by, "since")
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy(*by).orderBy("since")
    running_counts = daily_deltas.select(
        *by,
        F.sum("step").over(window).alias(output_col),
        *alias_columns(
            first_day="since", last_day=F.date_sub(F.lead("since").over(window), 1)
        ),
    )
    return explode_days(running_counts.filter(F.col(output_col) > 0))
