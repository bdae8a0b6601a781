"""Demand reports and models, computed from a directory of extracts or a built warehouse."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt.demand import forecast, loss_risk, outcomes
from forecourt.dimensions.segments import filter_finest_grain
from forecourt.functions.dates import Period
from forecourt.plans.model import open_model
from forecourt.selection import SELECT_ALL, Selection
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources.folders import staged


def reservations_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current reservations enriched with their handover and return branches and reserved class size."""
    model = open_model(spark, data_dir)
    return outcomes.enrich_reservations(model.fact_reservations, model.branches)


def annual_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly outcomes of finished reservations: served, cancelled by customer or operator, or no-show."""
    return open_model(spark, data_dir).annual_demand


def segment_demand(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return reservation outcomes per year, branch and reserved class, with rollups."""
    model = open_model(spark, data_dir)
    if selection == SELECT_ALL:
        return model.segment_demand
    return outcomes.add_rollups(
        selection.by_branch_and_year(filter_finest_grain(model.segment_demand))
    )


def multi_year_demand(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return reservation outcomes across the selected years (default: all) by branch, class, both and overall."""
    return outcomes.aggregate_multi_year_demand(
        selection.by_branch_and_year(open_model(spark, data_dir).segment_demand)
    )


def worst_served_segments(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    min_reservations: int = 50,
    limit: int = 15,
) -> DataFrame:
    """Return the segments with the lowest served rate among those with at least `min_reservations`."""
    return outcomes.get_worst_served_segments(
        segment_demand(spark, data_dir, selection), min_reservations, limit
    )


def reservation_funnel(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return reservation funnel metrics per branch and handover date."""
    return outcomes.aggregate_daily_funnel(
        selection.apply(open_model(spark, data_dir).fact_reservations)
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
    cutoff: date | None = None,
    horizon_days: int = 28,
) -> DataFrame:
    """Write and return the daily reservation forecast per branch. Error metrics are written to ``forecast_error``.

    By default this is a backtest: the horizon ends today, so every forecast has an actual. Pass today as
    the cutoff to forecast future dates instead.
    """
    model = open_model(spark, data_dir, settings, warehouse_dir)
    cutoff = cutoff or settings.today - timedelta(horizon_days)
    demand = staged(
        forecast.aggregate_daily_demand(model.fact_reservations, cutoff, horizon_days)
    )
    forecasts = forecast.forecast_demand(demand, model.branches, cutoff, horizon_days)
    stored_forecasts = model.store_report("demand_forecast", forecasts)
    model.store_report("forecast_error", forecast.forecast_error(stored_forecasts))
    return stored_forecasts


def reservation_loss_risk(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Train on bookings before the cutoff (default: 1 January this year) and score the rest for loss risk.

    Writes the model, the scores and the holdout evaluation metrics (``loss_risk_quality``).
    """
    model = open_model(spark, data_dir, settings, warehouse_dir)
    cutoff = cutoff or date(settings.today.year, 1, 1)
    bookings = loss_risk.add_loss_label(model.fact_reservations)
    model_path = loss_risk.save_model(
        loss_risk.train_model(bookings, cutoff),
        model.output.folder / "models/loss_risk",
    )
    holdout = bookings.filter(Period(cutoff).contains("handover_date"))
    scores = model.store_report("loss_risk", loss_risk.score(holdout, model_path))
    model.store_report("loss_risk_quality", loss_risk.evaluate_scores(scores))
    return scores
