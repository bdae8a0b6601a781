"""Short-term forecast of daily reservations per branch.

forecast = network weekly level * branch share of the network * weekday share at the branch

Each factor is estimated from the full history using exponential decay, with a half-life that reflects how
quickly it changes. Small-sample estimates are shrunk towards a broader prior. The model needs only exact
sums from a single pass over the reservations, so forecasts are deterministic.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import Period
from forecourt.functions.numbers import (
    mean,
    zero_if_null,
    percent,
    safe_divide,
    total,
    totals,
)

# Half-lives of the exponential decay, in weeks.
LEVEL_HALF_LIFE = 1.5
BRANCH_HALF_LIFE = 4
WEEKDAY_HALF_LIFE = 26

# Reservation count at which an estimate and its prior are weighted equally.
SHRINKAGE_PRIOR_COUNT = 400


def aggregate_daily_demand(
    reservations: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Count reservations per branch and handover ``day``, up to the end of the forecast horizon."""
    period = Period(end=cutoff + timedelta(horizon_days))
    return (
        reservations.filter(period.contains("handover_date"))
        .groupBy("branch_id", F.col("handover_date").alias("day"))
        .agg(F.count("*").alias("demand"))
    )


def forecast_demand(
    demand: DataFrame, branches: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return ``forecast`` and ``actual`` per branch and horizon day, fitting only on data up to the cutoff."""
    horizon = Period.following(cutoff, horizon_days)
    days = F.explode(F.sequence(F.lit(horizon.start), F.lit(horizon.end)))
    return (
        branches.select("branch_id", days.alias("day"))
        .withColumn("weekday", F.weekday("day"))
        .join(
            _forecast_by_weekday(demand.filter(F.col("day") <= cutoff), cutoff),
            ["branch_id", "weekday"],
            "left",
        )
        .join(demand, ["branch_id", "day"], "left")
        .select(
            "branch_id",
            "day",
            *alias_columns(
                actual=zero_if_null("demand"), forecast=zero_if_null("forecast")
            ),
        )
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute weighted absolute percentage error (WAPE), percentage bias and RMSE per branch."""
    error = F.col("forecast") - F.col("actual")
    return forecasts.groupBy("branch_id").agg(
        *totals("actual", "forecast"),
        *alias_columns(
            error_pct=percent(F.sum(F.abs(error)), F.sum("actual")),
            bias_pct=percent(F.sum(error), F.sum("actual")),
            rmse=F.sqrt(mean(error * error)),
        ),
    )


def _forecast_by_weekday(history: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each weekday for every branch with history. The global windows process only one row per branch."""
    weeks_ago = F.floor(F.datediff(F.lit(cutoff), "day") / 7)

    def decayed_demand(half_life: float) -> Column:
        return F.col("demand") * F.pow(0.5, weeks_ago / half_life).cast(
            "decimal(13,12)"
        )

    def network_total(column: Column | str) -> Column:
        return F.sum(column).over(Window.partitionBy())

    branch_totals = history.groupBy("branch_id").agg(
        *alias_columns(
            last_week=total(F.when(weeks_ago < 1, F.col("demand"))),
            level_weeks=total(decayed_demand(LEVEL_HALF_LIFE)),
            branch_weeks=total(decayed_demand(BRANCH_HALF_LIFE)),
            all_weeks=total(decayed_demand(WEEKDAY_HALF_LIFE)),
            by_weekday=F.array(
                *[
                    total(
                        F.when(F.weekday("day") == n, decayed_demand(WEEKDAY_HALF_LIFE))
                    )
                    for n in range(7)
                ]
            ),
        )
    )
    smoothed_level = network_total("level_weeks") * (1 - 0.5 ** (1 / LEVEL_HALF_LIFE))
    level = _shrink_estimate(
        network_total("last_week"), smoothed_level, network_total("last_week")
    )
    branch_level = level * zero_if_null(
        safe_divide("branch_weeks", network_total("branch_weeks"))
    )
    weekday_shares = [
        _shrink_estimate(
            safe_divide(count, "all_weeks"),
            safe_divide(network_total(count), network_total("all_weeks")),
            F.col("all_weeks"),
        )
        for count in (F.col("by_weekday")[weekday] for weekday in range(7))
    ]
    weekday_forecasts = branch_totals.select(
        "branch_id",
        F.array(*[branch_level * share for share in weekday_shares]).alias("week"),
    )
    return weekday_forecasts.select(
        "branch_id", F.posexplode("week").alias("weekday", "forecast")
    )


def _shrink_estimate(estimate: Column, prior: Column, sample_size: Column) -> Column:
    weight = safe_divide(sample_size, sample_size + SHRINKAGE_PRIOR_COUNT)
    return weight * estimate + (1 - weight) * prior
