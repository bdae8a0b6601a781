"""Segments keyed by year, branch and vehicle class. Branches without a name are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import join_branch

SEGMENT_KEY = ["year", "branch_id", "vehicle_class"]
SEGMENT_GRAINS = {
    "BRANCH_CLASS": ["branch_id", "vehicle_class"],
    "BRANCH": ["branch_id"],
    "CLASS": ["vehicle_class"],
}


def assign_segments(df: DataFrame, branches: DataFrame) -> DataFrame:
    """Filter rentals or reservations to those that belong to a segment, and add the handover ``year``."""
    valid_df = df.dropna(subset=["handover_date", "vehicle_class"]).withColumn(
        "year", F.year("handover_date")
    )
    return join_branch(
        valid_df, branches.filter(F.isnotnull("branch_name")), how="left_semi"
    )


def filter_finest_grain(rollup: DataFrame) -> DataFrame:
    return rollup.filter(F.col("grain") == "BRANCH_CLASS").drop("grain")
