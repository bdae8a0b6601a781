"""Entry points for fleet tables and reports, reading from a directory of extracts or a built warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.demand.outcomes import aggregate_multi_year_demand
from forecourt.fleet import (
    availability,
    close,
    lifetime,
    matrices,
    rebalancing,
    segments,
    sketches,
    snapshot,
    utilization,
)
from forecourt.fleet.overrides import VEHICLE_DAY_KEY, StatusOverrideStore
from forecourt.functions.dates import Period
from forecourt.operators.ordering import top_n_per_group
from forecourt.plans.model import Model, open_model
from forecourt.selection import SELECT_ALL, Selection
from forecourt.settings import DEFAULT_SETTINGS, Settings


def daily_close(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write daily handovers, returns, revenue and vehicle counts per branch, and return the selected rows."""
    return selection.apply(
        open_model(spark, data_dir, settings, warehouse_dir).store("daily_close"), "day"
    )


def branch_ranking(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each branch's all-time rentals and revenue, and its current occupancy."""
    model = open_model(spark, data_dir)
    branches = selection.by_branch_only(model.branches)
    return close.rank_branches(
        model.fact_rentals, model.rental_charges.revenue(), model.vehicles, branches
    )


def manual_status_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the posted vehicle status ranges into the vehicle-day overrides table and return the table."""
    model = open_model(spark, data_dir, warehouse_dir=warehouse_dir)
    override_store = StatusOverrideStore(model.output)
    override_store.merge(model.form_posts, model.vehicles)
    return override_store.table.read()


def latest_manual_statuses(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    warehouse_dir: str | None = None,
    limit: int = 20,
) -> DataFrame:
    """Merge all posts and return the most recently entered vehicle-day overrides."""
    statuses = selection.apply(
        manual_status_merge(spark, data_dir, warehouse_dir), "day"
    )
    return top_n_per_group(statuses, [F.desc("posted_at"), *VEHICLE_DAY_KEY], limit)


def availability_grid(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write each fleet vehicle's daily status for the previous, current and next month; return the selected rows."""
    return selection.apply(
        open_model(spark, data_dir, settings, warehouse_dir).store("availability_grid"),
        "day",
    )


def availability_matrix(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the counter's planning board, with one row per vehicle and one column per day of the current month."""
    month = Period.months_around(settings.today, 0)
    grid = open_model(spark, data_dir, settings).availability(month)
    return availability.build_planning_board(selection.by_branch_only(grid), month)


def upcoming_fleet_shortfall(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare open reservations with available vehicles per branch, class and day, through the end of next month."""
    model = open_model(spark, data_dir, settings)
    horizon = _default_planning_horizon(settings)
    supply_demand = availability.compute_supply_and_demand(
        model.availability(horizon), model.fact_reservations, horizon
    )
    return selection.apply(supply_demand.filter("reserved > 0"), "day")


def fleet_rebalancing(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
    horizon_days: int | None = None,
) -> DataFrame:
    """Write and return the minimum-cost vehicle transfers that cover as much of the upcoming shortfall as possible.

    The horizon defaults to that of `upcoming_fleet_shortfall`. Any remaining shortfall is reported in the
    ``shortfall_coverage`` table.
    """
    model = open_model(spark, data_dir, settings, warehouse_dir)
    horizon = (
        Period.following(settings.today, horizon_days)
        if horizon_days
        else _default_planning_horizon(settings)
    )
    grid = model.availability(Period(settings.today, horizon.end))
    lanes = rebalancing.aggregate_transfer_lanes(model.ops_logs, model.branches)
    plan = rebalancing.plan_transfers(
        grid, model.fact_reservations, model.branches, lanes, horizon
    )
    transfers = model.store_report("recommended_transfers", plan.transfers)
    model.store_report(
        "shortfall_coverage",
        rebalancing.compute_shortfall_coverage(plan.needs, transfers),
    )
    return transfers


def annual_kpis(
    spark: SparkSession, data_dir: str, years: Period | None = None
) -> DataFrame:
    """Return fleet size, occupancy and USD revenue per rented day, by year and across all or the given years."""
    kpis = open_model(spark, data_dir).annual_kpis
    return utilization.filter_kpis_to_period(kpis, years) if years else kpis


def monthly_utilization(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return rented days per month, branch and class, relative to the class's service days across all branches."""
    return selection.by_branch_only(
        open_model(spark, data_dir, settings).monthly_utilization
    )


def utilization_heatmap(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return mean utilization, pivoted to one row per year and class and one column per month."""
    monthly = open_model(spark, data_dir, settings).monthly_utilization
    return utilization.utilization_heatmap(selection.by_branch_only(monthly))


def fleet_segments(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count vehicles per year by dominant segment, the branch and class in which each was rented most."""
    model = open_model(spark, data_dir)
    if selection == SELECT_ALL:
        return model.fleet_segments
    return segments.fleet_segments(
        selection.by_branch_and_year(model.dominant_segments)
    )


def fleet_matrices(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return two dense heat maps: vehicles by class and year, and currently available ones by branch and category."""
    model = open_model(spark, data_dir)
    dominant_segments = selection.by_branch_and_year(model.dominant_segments)
    return matrices.build_fleet_matrices(
        dominant_segments, selection.in_branches(model.vehicles), model.branches
    )


def segment_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return revenue, fleet size and lost reservations per year, branch and class."""
    return selection.by_branch_and_year(open_model(spark, data_dir).segment_kpis)


def segment_yield(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return net revenue per vehicle and occupancy for each branch and class, across all or the selected years."""
    model = open_model(spark, data_dir)
    dominant_segments = selection.by_branch_and_year(model.dominant_segments)
    return segments.compute_segment_yield(
        model.segment_revenue, dominant_segments, model.vehicles
    )


def segment_heatmaps(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return branch-by-class heat map cells for served and cancelled shares, net revenue per vehicle and occupancy."""
    demand = aggregate_multi_year_demand(
        selection.by_branch_and_year(open_model(spark, data_dir).segment_demand)
    )
    return segments.build_class_heatmaps(
        demand, segment_yield(spark, data_dir, selection)
    )


def vehicle_lifetime_costs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write and return each vehicle's lifetime usage, revenue, and incident and transfer costs."""
    model = open_model(spark, data_dir, settings, warehouse_dir)
    rentals = model.headers_once(*lifetime.RENTAL_COLUMNS)
    lifetime_costs = lifetime.compute_lifetime_costs(
        model.vehicles, rentals, model.ops_logs, settings.today
    )
    return model.store_report("vehicle_lifetime_costs", lifetime_costs)


def vehicle_state(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the current fleet with each vehicle's branch, category and state."""
    model = open_model(spark, data_dir)
    return snapshot.vehicle_state(
        selection.by_branch_only(model.vehicles), model.branches
    )


def fleet_snapshot(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count the current fleet by state (on rent, ready, other): overall, by branch, by category and by both."""
    return snapshot.build_fleet_snapshot(
        selection.by_branch_only(open_model(spark, data_dir).vehicles)
    )


def approx_occupancy(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write mergeable occupancy sketches per branch and month, and return monthly and yearly estimates from them."""
    model = open_model(spark, data_dir, settings, warehouse_dir)
    monthly_sketches = sketches.occupancy_sketches(model.fact_rentals, model.observed)
    return sketches.estimate_occupancy(
        model.store_report("occupancy_sketches", monthly_sketches)
    )


def _default_planning_horizon(settings: Settings) -> Period:
    return Period(
        settings.today + timedelta(1), Period.months_around(settings.today, 1).end
    )
