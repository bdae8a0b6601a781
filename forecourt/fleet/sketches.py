"""Pre-aggregated occupancy summaries that can be rolled up without rescanning the rentals.

Distinct counts are not additive across branches or months, but their HyperLogLog sketches can be merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import Period, month_label, month_start
from forecourt.operators.intervals import explode_days, clip
from forecourt.operators.reshape import aggregate_grouping_sets
from forecourt.sources.catalog import PLACEHOLDER_VEHICLE_ID

# 2^14 registers give a standard error of 0.8%.
SKETCH_PRECISION_BITS = 14


def occupancy_sketches(rentals: DataFrame, observation_period: Period) -> DataFrame:
    """Return exact contract-days and HLL sketches of distinct vehicle-days and vehicles per branch and month."""
    daily_rentals = explode_days(
        clip(
            rentals.filter(F.col("vehicle_id") != PLACEHOLDER_VEHICLE_ID),
            observation_period,
        )
    )
    return daily_rentals.groupBy("branch_id", month_start("day").alias("month")).agg(
        *alias_columns(
            car_days=F.count("*"),
            occupied=F.hll_sketch_agg(
                F.xxhash64("vehicle_id", "day"), SKETCH_PRECISION_BITS
            ),
            vehicles=F.hll_sketch_agg("vehicle_id", SKETCH_PRECISION_BITS),
        )
    )


def sketch_estimate_aggregates() -> list[Column]:
    """Return aggregate expressions that merge the stored sketches into estimates for any grouping."""
    return alias_columns(
        car_days=F.sum("car_days"),
        occupied_estimate=F.hll_sketch_estimate(F.hll_union_agg("occupied")),
        vehicles_estimate=F.hll_sketch_estimate(F.hll_union_agg("vehicles")),
    )


def estimate_occupancy(sketches: DataFrame) -> DataFrame:
    """Estimate occupancy per branch and month, per branch and year, and per year."""
    month = month_label("month")
    sketches_with_periods = sketches.withColumns(
        {"month": month, "year": F.substring(month, 1, 4)}
    )
    grains = {
        "BRANCH_MONTH": ["branch_id", "month"],
        "BRANCH_YEAR": ["branch_id", "year"],
        "YEAR": ["year"],
    }
    return aggregate_grouping_sets(
        sketches_with_periods, grains, *sketch_estimate_aggregates()
    ).select(
        "grain",
        "branch_id",
        F.coalesce("month", "year").alias("period"),
        "car_days",
        "occupied_estimate",
        "vehicles_estimate",
    )
