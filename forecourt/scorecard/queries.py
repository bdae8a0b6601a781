"""Scorecard and trend queries over a directory of extracts or a built warehouse.

If the selection's period has a start date, lookback reports use it instead of the standard periods.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import filter_airport_branches
from forecourt.functions.dates import ALL_TIME, Period
from forecourt.operations.reports import open_alerts
from forecourt.operators.reshape import union_all
from forecourt.plans.model import open_model
from forecourt.scorecard import cards, periods, trends
from forecourt.scorecard.overview import build_overview
from forecourt.scorecard.periods import LookbackPeriods
from forecourt.selection import SELECT_ALL, Selection
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources.folders import staged

HOME_DAYS_BACK = 30


def home_overview(
    spark: SparkSession,
    data_dir: str,
    selection: Selection | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return revenue, handovers, returns, occupancy and alerts for the user's branches, by default looking back 30 days.

    Without a selection, return the overview for two viewers: an administrator and a user restricted to airport branches.
    """
    model = open_model(spark, data_dir, settings)
    default_viewers = {
        "ADMIN": SELECT_ALL,
        "AIRPORT": Selection(allowed_branches=filter_airport_branches(model.branches)),
    }
    viewers = {"USER": selection} if selection else default_viewers
    has_period = selection and selection.period != ALL_TIME
    period = (
        selection.period
        if has_period
        else Period.looking_back(settings.today, HOME_DAYS_BACK)
    )
    daily_close_df = staged(model.daily_close.filter(period.contains("day")))
    alerts_df = staged(open_alerts(model.ops_logs, period))
    return union_all(
        build_overview(
            daily_close_df,
            alerts_df,
            model.branches,
            replace(viewer_selection, period=period),
        ).select(F.lit(name).alias("viewer"), "*")
        for name, viewer_selection in viewers.items()
    )


def balanced_scorecard(
    spark: SparkSession,
    data_dir: str,
    selection: Selection | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return demand, capacity and value KPIs with their status for one period, per visible branch and overall.

    The period defaults to the high season around the most recent New Year, and the selection to airport branches.
    """
    model = open_model(spark, data_dir, settings)
    year = settings.today.year
    selection = selection or Selection(
        allowed_branches=filter_airport_branches(model.branches)
    )
    period = (
        Period(date(year - 1, 11, 15), date(year, 2, 28))
        if selection.period == ALL_TIME
        else selection.period
    )
    lookback = LookbackPeriods.chosen(
        replace(period, start=period.start or settings.calendar.start), settings.today
    )
    reservations_df, daily_close_df, branches_df = _filter_to_selected_branches(
        selection, model.fact_reservations, model.daily_close, model.branches
    )
    current_and_prior_df = staged(
        daily_close_df.filter(lookback.longest(cards.DAYS_PER_YEAR).contains("day"))
    )
    scorecard_df = cards.build_balanced_scorecard(
        reservations_df, current_and_prior_df, branches_df, lookback
    ).drop("days_back")
    return selection.unless_locked_out(scorecard_df, model.branches)


def period_branch_kpis(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank branches by revenue for each lookback period, with occupancy and availability."""
    model = open_model(spark, data_dir, settings)
    daily_close_df, branches_df = _filter_to_selected_branches(
        selection, model.daily_close, model.branches
    )
    return periods.compute_branch_kpis(
        daily_close_df,
        branches_df,
        LookbackPeriods.chosen(selection.period, settings.today),
    )


def period_network_kpis(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return activity, revenue, occupancy and availability across the selected branches for each lookback period."""
    (daily_close_df,) = _filter_to_selected_branches(
        selection, open_model(spark, data_dir, settings).daily_close
    )
    return periods.compute_network_kpis(
        daily_close_df, LookbackPeriods.chosen(selection.period, settings.today)
    )


def period_funnel(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the reservation funnel for each lookback period, per branch and overall."""
    (reservations_df,) = _filter_to_selected_branches(
        selection, open_model(spark, data_dir, settings).fact_reservations
    )
    return periods.compute_reservation_funnel(
        reservations_df, LookbackPeriods.chosen(selection.period, settings.today)
    )


def network_trend(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return daily and monthly rentals, revenue, occupancy and yield across the selected branches."""
    return trends.network_trend(
        selection.apply(open_model(spark, data_dir, settings).daily_close, "day")
    )


def latest_branch_days(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
    limit: int = 1000,
) -> DataFrame:
    """Return the latest daily close rows up to today, with the branch name."""
    model = open_model(spark, data_dir, settings)
    daily_close_df = selection.apply(model.daily_close, "day").filter(
        Period(end=settings.today).contains("day")
    )
    return trends.latest_branch_days(daily_close_df, model.branches, limit)


def availability_heatmap(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
    days_back: int = 30,
) -> DataFrame:
    """Pivot net available vehicles to one row per branch and one column per recent day, ending with today."""
    daily_activity_df = selection.by_branch_only(
        open_model(spark, data_dir, settings).daily_activity
    )
    return trends.availability_heatmap(
        daily_activity_df, Period.looking_back(settings.today, days_back)
    )


def scorecard_demand(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return served, lost and cancelled rates with their status for each lookback period, per branch and overall."""
    model = open_model(spark, data_dir, settings)
    reservations_df, branches_df = _filter_to_selected_branches(
        selection, model.fact_reservations, model.branches
    )
    return cards.build_demand_scorecard(
        reservations_df,
        branches_df,
        LookbackPeriods.chosen(selection.period, settings.today),
    )


def scorecard_capacity(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return utilization, sold-out and underused days with their status for each lookback period, per branch and overall."""
    model = open_model(spark, data_dir, settings)
    daily_activity_df, branches_df = _filter_to_selected_branches(
        selection, model.daily_activity, model.branches
    )
    return cards.build_capacity_scorecard(
        daily_activity_df,
        branches_df,
        LookbackPeriods.chosen(selection.period, settings.today),
    )


def scorecard_value(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return yield, average ticket and year-over-year growth for each lookback period, per branch and overall."""
    model = open_model(spark, data_dir, settings)
    daily_close_df, branches_df = _filter_to_selected_branches(
        selection, model.daily_close, model.branches
    )
    return cards.build_value_scorecard(
        daily_close_df,
        branches_df,
        LookbackPeriods.chosen(selection.period, settings.today),
    )


def _filter_to_selected_branches(
    selection: Selection, *dfs: DataFrame
) -> list[DataFrame]:
    """Filter each DataFrame to the selected branches. The date filter is skipped because each report applies its own."""
    return [selection.at_any_time().by_branch_only(df) for df in dfs]
