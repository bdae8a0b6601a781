"""Reservation outcomes aggregated by year, segment and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import join_handover_and_return_branches
from forecourt.dimensions.segments import (
    SEGMENT_KEY,
    SEGMENT_GRAINS,
    filter_finest_grain,
    assign_segments,
)
from forecourt.functions.columns import alias_columns
from forecourt.functions.numbers import percent, rounded_percent, totals
from forecourt.functions.vehicle_class import class_size
from forecourt.operators.ordering import top_n_per_group
from forecourt.operators.reshape import aggregate_grouping_sets

SERVED = "served"
OPEN = "open"
LOST_OUTCOMES = ("customer_cancel", "no_show", "operator_cancel")
FINISHED_OUTCOMES = (SERVED, *LOST_OUTCOMES)


def was_processed() -> Column:
    return (F.col("status") == "Processed") & (F.col("outcome") == SERVED)


def was_cancelled(outcome: str) -> Column:
    return (F.col("status") == "Cancelled") & (F.col("outcome") == outcome)


def enrich_reservations(reservations: DataFrame, branches: DataFrame) -> DataFrame:
    return join_handover_and_return_branches(reservations, branches).select(
        "reservation_id",
        "booked_at",
        "handover_date",
        "return_date",
        "vehicle_class",
        "status",
        "outcome",
        "branch_name",
        "city",
        "return_branch_name",
        class_size("vehicle_class").alias("class_size"),
    )


def annual_demand(reservations: DataFrame) -> DataFrame:
    """Count finished reservations by year and outcome. The cancel rate includes every outcome except served."""
    with_year = reservations.filter(F.isnotnull("handover_date")).withColumn(
        "year", F.year("handover_date")
    )
    shares = {
        f"{outcome}_pct": _pct_of_reservations(F.col(outcome))
        for outcome in FINISHED_OUTCOMES
    }
    return _count_outcomes(with_year, "year").withColumns(
        {**shares, "cancel_rate_pct": _cancel_rate()}
    )


def segment_demand(reservations: DataFrame, branches: DataFrame) -> DataFrame:
    """Count outcomes per year, branch and reserved class, with branch, class and year rollups."""
    return add_rollups(
        _count_outcomes(assign_segments(reservations, branches), *SEGMENT_KEY)
    )


def add_rollups(counts: DataFrame) -> DataFrame:
    """Add branch, class and year rollups to segment outcome counts, and compute rates at every grain."""
    grains = {**SEGMENT_GRAINS, "YEAR": []}
    return _with_rates(
        aggregate_grouping_sets(
            counts, grains, *totals("reservations", *FINISHED_OUTCOMES), within=["year"]
        )
    )


def aggregate_multi_year_demand(segments: DataFrame) -> DataFrame:
    """Aggregate `segment_demand` across years, recomputing rates from the totals instead of averaging them."""
    grains = {**SEGMENT_GRAINS, "ALL": []}
    return _with_rates(
        aggregate_grouping_sets(
            filter_finest_grain(segments),
            grains,
            *totals("reservations", *FINISHED_OUTCOMES),
        )
    )


def get_worst_served_segments(
    segments: DataFrame, min_reservations: int, limit: int
) -> DataFrame:
    """Return the segments with the lowest served rate per grain, among those of any year meeting `min_reservations`."""
    eligible = segments.filter(
        F.col("grain").isin(*SEGMENT_GRAINS)
        & (F.col("reservations") >= min_reservations)
    )
    return top_n_per_group(
        eligible, ["served_pct", *SEGMENT_KEY], limit, by=["grain"]
    ).select("grain", "place", *SEGMENT_KEY, "reservations", SERVED, "served_pct")


def funnel_aggregates() -> list[Column]:
    """Return the funnel's aggregate expressions. The counts are neither mutually exclusive nor exhaustive."""
    counts = {
        "reservations": F.count("*"),
        "processed": F.count_if(was_processed()),
        "customer_cancels": F.count_if(was_cancelled("customer_cancel")),
        "operator_cancels": F.count_if(was_cancelled("operator_cancel")),
        "no_shows": F.count_if(F.col("no_show") == 1),
        "still_open": F.count_if(F.col("status") == "Open"),
        "offers": F.count_if(F.col("status") == "Offer"),
    }
    lost = counts["customer_cancels"] + counts["operator_cancels"] + counts["no_shows"]
    return alias_columns(
        **counts,
        lost=lost,
        processed_pct=percent(counts["processed"], counts["reservations"]),
        lost_pct=percent(lost, counts["reservations"]),
    )


def aggregate_daily_funnel(reservations: DataFrame) -> DataFrame:
    return reservations.groupBy("branch_id", "handover_date").agg(*funnel_aggregates())


def _count_outcomes(reservations: DataFrame, *group_cols: str) -> DataFrame:
    outcome = F.col("outcome")
    counts = [F.count_if(outcome == name).alias(name) for name in FINISHED_OUTCOMES]
    return (
        reservations.filter(outcome.isin(*FINISHED_OUTCOMES))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("reservations"), *counts)
    )


def _pct_of_reservations(count: Column) -> Column:
    return rounded_percent(count, "reservations").cast("decimal(18,2)")


def _cancel_rate() -> Column:
    return _pct_of_reservations(F.col("reservations") - F.col(SERVED))


def _with_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "served_pct": _pct_of_reservations(F.col(SERVED)),
            "cancel_rate_pct": _cancel_rate(),
        }
    )
