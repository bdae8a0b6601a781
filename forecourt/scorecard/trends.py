"""Time series reports on the daily close: trends, latest rows and an availability heatmap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import join_branch
from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import Period, month_label
from forecourt.functions.money import full_precision_pesos
from forecourt.functions.numbers import percent, safe_divide, total, totals
from forecourt.operators.ordering import top_n_per_group
from forecourt.operators.reshape import matrix, explode_rows


def network_trend(daily_close_df: DataFrame) -> DataFrame:
    """Aggregate all branches by day and by month. A branch's fleet counts only on days with a daily close row."""
    daily_totals_df = daily_close_df.groupBy("day").agg(
        *totals("handovers", "returns", "revenue_local", "fleet", "rented", "available")
    )
    period_keys = explode_rows(
        {"grain": F.lit("DAY"), "period": F.col("day").cast("string")},
        {"grain": F.lit("MONTH"), "period": month_label("day")},
    )
    period_totals_df = (
        daily_totals_df.select("*", period_keys)
        .groupBy("grain", "period")
        .agg(
            *totals("handovers", "returns"),
            *alias_columns(
                revenue_local=full_precision_pesos(total("revenue_local")),
                fleet_days=total("fleet"),
                rented_days=total("rented"),
                available_days=total("available"),
                peak_rented=F.max("rented"),
            ),
        )
    )
    return period_totals_df.withColumns(
        {
            "occupancy_pct": percent("rented_days", "fleet_days"),
            "yield_local": safe_divide("revenue_local", "fleet_days"),
        }
    )


def latest_branch_days(
    daily_close_df: DataFrame, branches_df: DataFrame, limit: int
) -> DataFrame:
    """Return the latest daily close rows for the branches in ``branches_df``, with the branch name."""
    joined_df = join_branch(
        daily_close_df, branches_df, how="inner", branch_name="branch_name"
    )
    latest_df = top_n_per_group(joined_df, [F.desc("day"), "branch_id"], limit)
    return latest_df.select(
        "place",
        "day",
        "branch_id",
        "branch_name",
        *daily_close_df.drop("day", "branch_id").columns,
    )


def availability_heatmap(daily_close_df: DataFrame, period: Period) -> DataFrame:
    """Pivot net available vehicles to one row per active branch and one column per day, named after its date.

    A day without a daily close row has no rentals or reservations, so it defaults to the branch's fleet size.
    """
    days = (
        period.start + timedelta(offset)
        for offset in range((period.end - period.start).days + 1)
    )
    day_cols = {day: f"day_{day:%Y_%m_%d}" for day in days}
    pivoted_df = matrix(
        daily_close_df.filter(period.contains("day")),
        ["branch_id", "fleet"],
        "day",
        day_cols,
        "available_net",
        F.max,
    )
    return pivoted_df.select(
        "branch_id",
        *[F.coalesce(name, "fleet").alias(name) for name in day_cols.values()],
    )
