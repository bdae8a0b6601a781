"""The three perspectives of the balanced scorecard: demand, capacity and value."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.demand.outcomes import was_cancelled, was_processed
from forecourt.dimensions.lookups import BRANCH_ROLLUP_GRAINS
from forecourt.functions.columns import alias_columns
from forecourt.functions.grading import KpiThresholds
from forecourt.functions.money import full_precision_pesos
from forecourt.functions.numbers import zero_if_null, percent, safe_divide, totals
from forecourt.operators.reshape import aggregate_grouping_sets, explode_rows, union_all
from forecourt.scorecard.periods import (
    SCOPE_COLUMNS,
    LookbackPeriods,
    aggregate_by_scope,
)

# Green and yellow status thresholds for each KPI.
KPI_GOALS = {
    "served": KpiThresholds.floor(95, 92),
    "lost": KpiThresholds.ceiling(3, 5),
    "cancel": KpiThresholds.ceiling(4, 6),
    "utilization": KpiThresholds(green=(80, 88), yellow=(70, 92)),
    "sold_out": KpiThresholds.ceiling(4, 7),
    "underused": KpiThresholds.ceiling(6, 10),
    "growth": KpiThresholds.floor(0, -5),
}
UNDERUSED_BELOW_PCT = 70
DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365


def build_demand_scorecard(
    reservations_df: DataFrame,
    branches_df: DataFrame,
    periods: LookbackPeriods,
    thresholds: Mapping[str, KpiThresholds] = KPI_GOALS,
) -> DataFrame:
    """Compute the rates of reservations served, lost (operator cancellation or no-show) and cancelled once confirmed."""
    is_no_show = F.col("no_show") == 1
    is_confirmed = F.col("status").isin("Processed", "Cancelled") | is_no_show
    counts_df = aggregate_by_scope(
        periods.assign(reservations_df, "handover_date"),
        *alias_columns(
            reservations=F.count("*"),
            served=F.count_if(was_processed()),
            lost=F.count_if(was_cancelled("operator_cancel")) + F.count_if(is_no_show),
            cancelled=F.count_if(F.col("cancelled") == 1),
            confirmed=F.count_if(is_confirmed),
        ),
    )
    return periods.every_scope(counts_df, branches_df).select(
        *SCOPE_COLUMNS,
        zero_if_null("reservations").alias("reservations"),
        *_kpi_with_status(
            "served", "pct", percent("served", "reservations"), thresholds
        ),
        *_kpi_with_status("lost", "pct", percent("lost", "reservations"), thresholds),
        *_kpi_with_status(
            "cancel", "pct", percent("cancelled", "confirmed"), thresholds
        ),
    )


def build_capacity_scorecard(
    daily_close_df: DataFrame,
    branches_df: DataFrame,
    periods: LookbackPeriods,
    thresholds: Mapping[str, KpiThresholds] = KPI_GOALS,
) -> DataFrame:
    """Compute utilization, plus sold-out and underused days normalized to a month so periods are comparable."""
    recent_df = daily_close_df.filter(periods.longest().contains("day"))
    daily_totals_df = aggregate_grouping_sets(
        recent_df,
        BRANCH_ROLLUP_GRAINS,
        *totals("rented", "fleet", "available_net"),
        within=["day"],
    )
    counts_df = (
        periods.assign(daily_totals_df)
        .groupBy(*SCOPE_COLUMNS)
        .agg(
            *totals("rented", "fleet"),
            *alias_columns(
                data_days=F.count("*"),
                sold_out=F.count_if(F.col("available_net") == 0),
                underused=F.count_if(
                    F.col("rented") * 100 < F.col("fleet") * UNDERUSED_BELOW_PCT
                ),
            ),
        )
    )

    def normalize_to_month(count_col: str) -> Column:
        return safe_divide(F.col(count_col) * DAYS_PER_MONTH, F.col("days_back") + 1)

    return periods.every_scope(counts_df, branches_df).select(
        *SCOPE_COLUMNS,
        zero_if_null("data_days").alias("data_days"),
        *_kpi_with_status("utilization", "pct", percent("rented", "fleet"), thresholds),
        *_kpi_with_status(
            "sold_out", "days", normalize_to_month("sold_out"), thresholds
        ),
        *_kpi_with_status(
            "underused", "days", normalize_to_month("underused"), thresholds
        ),
    )


def build_value_scorecard(
    daily_close_df: DataFrame,
    branches_df: DataFrame,
    periods: LookbackPeriods,
    thresholds: Mapping[str, KpiThresholds] = KPI_GOALS,
) -> DataFrame:
    """Compute average ticket, yield (revenue per vehicle-day) and year-over-year yield growth."""
    in_current_period = periods.age().between(0, F.col("days_back"))
    in_prior_year_period = (periods.age() - DAYS_PER_YEAR).between(
        0, F.col("days_back")
    )

    def sum_if(flag_col: str, value_col: str) -> Column:
        return F.sum(F.when(F.col(flag_col), F.col(value_col)))

    current_and_prior_df = periods.repeat(
        daily_close_df.filter(periods.longest(DAYS_PER_YEAR).contains("day"))
    )
    metrics_df = aggregate_by_scope(
        current_and_prior_df.withColumns(
            {"now": in_current_period, "year_ago": in_prior_year_period}
        ),
        *alias_columns(
            revenue_local=sum_if("now", "revenue_local"),
            handovers=sum_if("now", "handovers"),
            yield_local=safe_divide(
                sum_if("now", "revenue_local"), sum_if("now", "fleet")
            ),
            prior_yield=safe_divide(
                sum_if("year_ago", "revenue_local"), sum_if("year_ago", "fleet")
            ),
        ),
    )
    growth_pct = F.when(
        F.col("yield_local") != 0, (safe_divide("yield_local", "prior_yield") - 1) * 100
    )
    return periods.every_scope(metrics_df, branches_df).select(
        *SCOPE_COLUMNS,
        full_precision_pesos(zero_if_null("revenue_local")).alias("revenue_local"),
        safe_divide("revenue_local", "handovers").alias("ticket"),
        "yield_local",
        "prior_yield",
        growth_pct.alias("growth_pct"),
        # Round so that floating-point error cannot change the status of a value exactly on a threshold.
        thresholds["growth"].light(F.round(growth_pct, 10)).alias("growth_light"),
    )


def build_balanced_scorecard(
    reservations_df: DataFrame,
    daily_close_df: DataFrame,
    branches_df: DataFrame,
    periods: LookbackPeriods,
) -> DataFrame:
    """Unpivot all nine KPIs into rows of ``kpi``, ``value`` and ``light``. Ticket and yield have no thresholds."""

    def unpivot_kpis(scorecard_df: DataFrame, *kpis: str) -> DataFrame:
        status_cols = {kpi: f"{kpi.rpartition('_')[0]}_light" for kpi in kpis}
        rows = [
            {
                "kpi": F.lit(kpi),
                "value": kpi,
                "light": (
                    status_col if status_col in scorecard_df.columns else F.lit(None)
                ),
            }
            for kpi, status_col in status_cols.items()
        ]
        return scorecard_df.select(*SCOPE_COLUMNS, explode_rows(*rows))

    return union_all(
        [
            unpivot_kpis(
                build_demand_scorecard(reservations_df, branches_df, periods),
                "served_pct",
                "lost_pct",
                "cancel_pct",
            ),
            unpivot_kpis(
                build_capacity_scorecard(daily_close_df, branches_df, periods),
                "utilization_pct",
                "sold_out_days",
                "underused_days",
            ),
            unpivot_kpis(
                build_value_scorecard(daily_close_df, branches_df, periods),
                "ticket",
                "yield_local",
                "growth_pct",
            ),
        ]
    )


def _kpi_with_status(
    name: str, unit: str, value: Column, thresholds: Mapping[str, KpiThresholds]
) -> list[Column]:
    return [
        value.alias(f"{name}_{unit}"),
        thresholds[name].light(value).alias(f"{name}_light"),
    ]
