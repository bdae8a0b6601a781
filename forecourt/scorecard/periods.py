"""Standard lookback periods, and branch- and network-level KPIs for each period."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.demand.outcomes import funnel_aggregates
from forecourt.dimensions.lookups import BRANCH_ROLLUP_GRAINS
from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import Period
from forecourt.functions.money import full_precision_pesos
from forecourt.functions.numbers import (
    clip_lower,
    mean,
    zero_if_null,
    percent,
    safe_divide,
    total,
    totals,
)
from forecourt.operators.joins import join_null_safe
from forecourt.operators.reshape import aggregate_grouping_sets, union_all
from forecourt.sources.readers import create_literal_df

STANDARD_DAYS_BACK = (0, 7, 30, 90, 365)
SCOPE_COLUMNS = ("days_back", "grain", "branch_id")


@dataclass(frozen=True)
class LookbackPeriods:
    """Date ranges that end on ``today`` and start ``days_back`` days earlier, inclusive of both bounds."""

    today: date
    days_back: Sequence[int] = STANDARD_DAYS_BACK

    @classmethod
    def chosen(cls, period: Period, today: date) -> Self:
        """Build a single lookback from ``period``, or the standard set if it has no start. The end defaults to today."""
        end = period.end or today
        return cls(end, [(end - period.start).days]) if period.start else cls(end)

    def age(self, date_col: str = "day") -> Column:
        return F.datediff(F.lit(self.today), date_col)

    def longest(self, extra_days: int = 0) -> Period:
        return Period.looking_back(self.today, max(self.days_back) + extra_days)

    def repeat(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per period."""
        return df.withColumn("days_back", F.explode(F.lit(list(self.days_back))))

    def assign(self, df: DataFrame, date_col: str = "day") -> DataFrame:
        """Explode each row into one row per period that contains its date."""
        return self.repeat(df.filter(self.longest().contains(date_col))).filter(
            self.age(date_col) <= F.col("days_back")
        )

    def every_scope(self, metrics_df: DataFrame, branches_df: DataFrame) -> DataFrame:
        """Return one row per period for each branch in ``branches_df`` and for the network; missing metrics are null."""
        return join_null_safe(
            self.repeat(build_scopes(branches_df)), metrics_df, SCOPE_COLUMNS
        )


def build_scopes(branches_df: DataFrame) -> DataFrame:
    """Return the ``grain`` and ``branch_id`` keys for each branch and for the network total."""
    network_df = create_literal_df(
        branches_df.sparkSession, [{"grain": "ALL"}], "grain string"
    )
    return union_all(
        [branches_df.select(F.lit("BRANCH").alias("grain"), "branch_id"), network_df]
    )


def aggregate_by_scope(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by ``days_back`` at branch and network level."""
    return aggregate_grouping_sets(
        df, BRANCH_ROLLUP_GRAINS, *aggregates, within=["days_back"]
    )


def compute_reservation_funnel(
    reservations_df: DataFrame, periods: LookbackPeriods
) -> DataFrame:
    """Compute the reservation funnel per period, for each branch with reservations and for the network."""
    return aggregate_by_scope(
        periods.assign(reservations_df, "handover_date"), *funnel_aggregates()
    )


def compute_branch_kpis(
    daily_close_df: DataFrame, branches_df: DataFrame, periods: LookbackPeriods
) -> DataFrame:
    """Compute KPIs per period for ``branches_df``, ranked by revenue. Means cover only days with a daily close row."""
    metrics_df = (
        periods.assign(daily_close_df)
        .groupBy("days_back", "branch_id")
        .agg(
            F.count("*").alias("active_days"),
            *totals("handovers", "returns", "revenue_local"),
            *alias_columns(
                occupancy_pct=mean(percent("rented", "fleet")),
                mean_available=mean("available"),
                mean_available_net=mean("available_net"),
                mean_pending=mean("pending"),
            ),
        )
    )
    revenue = full_precision_pesos(zero_if_null("revenue_local"))
    revenue_rank_window = Window.partitionBy("days_back").orderBy(
        revenue.desc(), "branch_id"
    )
    return (
        periods.repeat(branches_df.select("branch_id"))
        .join(metrics_df, ["days_back", "branch_id"], "left")
        .select(
            "days_back",
            "branch_id",
            F.row_number().over(revenue_rank_window).alias("place"),
            *[
                zero_if_null(name).alias(name)
                for name in ("active_days", "handovers", "returns")
            ],
            *alias_columns(
                revenue_local=revenue,
                ticket=safe_divide("revenue_local", "handovers"),
                occupancy_pct=zero_if_null("occupancy_pct"),
            ),
            "mean_available",
            "mean_available_net",
            "mean_pending",
        )
    )


def compute_network_kpis(
    daily_close_df: DataFrame, periods: LookbackPeriods
) -> DataFrame:
    """Compute network-wide KPIs for each period that has activity.

    ``occupancy_pct`` weights each day equally; ``branch_day_occupancy_pct`` weights each branch-day with a fleet equally.
    """
    occupancy = percent("rented", "fleet")
    daily_totals_df = daily_close_df.groupBy("day").agg(
        *totals(
            "handovers",
            "returns",
            "revenue_local",
            "fleet",
            "rented",
            "pending",
            "available",
            "available_net",
        ),
        *alias_columns(branch_days=F.count("*"), branches=F.collect_set("branch_id")),
        *alias_columns(occupancies=F.sum(occupancy), with_fleet=F.count(occupancy)),
    )
    return (
        periods.assign(daily_totals_df)
        .groupBy("days_back")
        .agg(
            *alias_columns(
                active_days=F.count("*"),
                active_branches=F.size(
                    F.array_distinct(F.flatten(F.collect_set("branches")))
                ),
                handovers=total("handovers"),
                returns=total("returns"),
                revenue_local=full_precision_pesos(total("revenue_local")),
                ticket=safe_divide(F.sum("revenue_local"), F.sum("handovers")),
                returns_per_handover=safe_divide(F.sum("returns"), F.sum("handovers")),
                handovers_per_day=mean("handovers"),
                mean_fleet=mean("fleet"),
                mean_rented=mean("rented"),
                peak_rented=F.max("rented"),
                occupancy_pct=mean(percent("rented", clip_lower("fleet", 1))),
                branch_day_occupancy_pct=safe_divide(
                    F.sum("occupancies"), F.sum("with_fleet")
                ),
                pending_per_day=mean("pending"),
                mean_available=safe_divide(F.sum("available"), F.sum("branch_days")),
                mean_available_net=safe_divide(
                    F.sum("available_net"), F.sum("branch_days")
                ),
            )
        )
    )
