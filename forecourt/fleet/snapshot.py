"""Current fleet snapshot from the rental system's status flags. A vehicle can be flagged both on rent and ready."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import join_branch
from forecourt.functions.columns import alias_columns
from forecourt.functions.numbers import percent
from forecourt.operators.reshape import aggregate_grouping_sets

SNAPSHOT_GRAINS = {
    "ALL": [],
    "BRANCH": ["branch_id"],
    "CATEGORY": ["category"],
    "BRANCH_CATEGORY": ["branch_id", "category"],
}


def vehicle_state(vehicles: DataFrame, branches: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("on_rent") == 1, "On rent")
        .when(F.col("ready") == 1, "Ready to rent")
        .otherwise("Otro")
    )
    return join_branch(
        vehicles.filter("in_fleet"), branches, branch_name="branch_name", city="city"
    ).select(
        "vehicle_id",
        "plate",
        "vehicle_class",
        "category",
        "branch_id",
        "branch_name",
        "city",
        status.alias("vehicle_status"),
    )


def build_fleet_snapshot(vehicles: DataFrame) -> DataFrame:
    on_rent, ready = F.col("on_rent"), F.col("ready")
    counts = aggregate_grouping_sets(
        vehicles.filter("in_fleet"),
        SNAPSHOT_GRAINS,
        *alias_columns(
            vehicles=F.count("*"),
            on_rent=F.count_if(on_rent == 1),
            ready=F.count_if(ready == 1),
            ready_idle=F.count_if((ready == 1) & (on_rent == 0)),
            other=F.count_if((ready == 0) & (on_rent == 0)),
        ),
    )
    return counts.withColumn("utilization_pct", percent("on_rent", "vehicles"))
