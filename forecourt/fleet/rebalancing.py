"""Plan transfers that cover upcoming reservations with surplus vehicles from other branches.

Spark aggregates vehicles and reservations to one net position per branch and class, and the transfer log
to one price per lane. Only these aggregates are passed to the solver, so each class's group has at most one
row per pair of branches regardless of fleet size. Spark then assigns individual vehicles to the moves.
"""

from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.dimensions.lookups import join_branch
from forecourt.fleet import transport
from forecourt.fleet.availability import is_available, compute_supply_and_demand
from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import Period
from forecourt.functions.money import round_to_pesos
from forecourt.functions.numbers import mean, zero_if_null
from forecourt.operators.joins import salted_join
from forecourt.operators.ordering import with_row_numbers
from forecourt.operators.reshape import explode_rows
from forecourt.sources.folders import staged

# Pickle the solver module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(transport)

POOL_KEY = ["branch_id", "vehicle_class"]

# Lanes with no transfer history cost a multiple of the highest known price, or the default if no price is known.
UNKNOWN_LANE_COST_FACTOR = 2
DEFAULT_LANE_COST_PESOS = 500_000


class TransferPlan(NamedTuple):
    """The vehicles to transfer, and the ``need`` of each branch and class with a shortfall."""

    transfers: DataFrame
    needs: DataFrame


def aggregate_transfer_lanes(logs: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the mean ``price`` (whole pesos) and ``hours`` of past transfers per branch pair, in either direction."""
    valid_transfers = logs.where(
        (F.col("log_kind") == "transfer")
        & ~F.col("status").eqNullSafe("CANCELADO")
        & (F.col("branch_id") != F.col("to_branch_id"))
        & (F.col("cost_local") >= 0)
    )
    both_directions = explode_rows(
        {"origin_id": "branch_id", "destination_id": "to_branch_id"},
        {"origin_id": "to_branch_id", "destination_id": "branch_id"},
    )
    lanes = (
        valid_transfers.select(both_directions, "cost_local", "duration_hours")
        .groupBy("origin_id", "destination_id")
        .agg(
            *alias_columns(
                price=round_to_pesos(F.avg("cost_local")).cast("bigint"),
                hours=mean("duration_hours"),
            )
        )
    )
    for join_key in ("origin_id", "destination_id"):
        lanes = join_branch(lanes, branches, on=join_key, how="left_semi")
    return lanes


def plan_transfers(
    grid: DataFrame,
    reservations: DataFrame,
    branches: DataFrame,
    lanes: DataFrame,
    horizon: Period,
) -> TransferPlan:
    """Select vehicles to transfer, covering as much of the shortfall as possible at minimum cost.

    A branch's need for a class is its maximum daily shortfall over the horizon. Its surplus is the number of
    vehicles available on every day of the grid, minus its peak daily reservations, so the surplus never relies
    on a rented vehicle being returned. Any two branches in `branches` can exchange vehicles; ``lane_logged``
    indicates whether the cost comes from past transfers rather than the fallback price.
    """
    grid = staged(
        grid.select("vehicle_id", "day", "branch_id", "fleet_class", "status")
    )
    idle_vehicles = (
        grid.groupBy(
            "vehicle_id", "branch_id", F.col("fleet_class").alias("vehicle_class")
        )
        .agg(F.bool_and(is_available()).alias("always_free"))
        .where("always_free")
    )
    idle_vehicles = with_row_numbers(
        idle_vehicles, ["vehicle_id"], by=POOL_KEY, name="turn"
    )
    supply_demand = compute_supply_and_demand(
        grid.where(horizon.contains("day")), reservations, horizon
    )
    positions = staged(_compute_pool_positions(supply_demand, idle_vehicles))

    allocation_window = Window.partitionBy(*POOL_KEY).orderBy(
        "needed_by", "destination_id"
    )
    known_branch_positions = join_branch(positions, branches, how="left_semi")
    moves = _solve_min_cost_transfers(
        known_branch_positions, staged(lanes)
    ).withColumnRenamed("origin_id", "branch_id")
    moves = moves.withColumn("last_turn", F.sum("units").over(allocation_window))
    is_allocated = F.col("turn").between(
        F.col("last_turn") - F.col("units") + 1, F.col("last_turn")
    )
    transfers = (
        salted_join(idle_vehicles, moves, POOL_KEY, "inner", spread_by="vehicle_id")
        .where(is_allocated)
        .select(
            "vehicle_id",
            "vehicle_class",
            F.col("branch_id").alias("origin_id"),
            "destination_id",
            "needed_by",
            *alias_columns(
                destination_need="need",
                expected_cost_local=round_to_pesos("price"),
                expected_hours="hours",
            ),
            "lane_logged",
        )
    )
    return TransferPlan(transfers, positions.where("need > 0").drop("spare"))


def compute_shortfall_coverage(needs: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return the covered shortfall, expected transfer cost and remaining shortfall per branch and class."""
    inbound_totals = transfers.groupBy(
        F.col("destination_id").alias("branch_id"), "vehicle_class"
    ).agg(
        *alias_columns(
            covered=F.count("*"),
            expected_cost_local=round_to_pesos(F.sum("expected_cost_local")),
        )
    )
    coverage = needs.join(inbound_totals, POOL_KEY, "left").fillna(
        0, ["covered", "expected_cost_local"]
    )
    return coverage.withColumn("uncovered", F.col("need") - F.col("covered"))


def _compute_pool_positions(
    supply_demand: DataFrame, idle_vehicles: DataFrame
) -> DataFrame:
    peak_demand = supply_demand.groupBy(*POOL_KEY).agg(
        *alias_columns(
            need=F.max("shortfall"),
            needed_by=F.min(F.when(F.col("shortfall") > 0, F.col("day"))),
            peak_reserved=F.max("reserved"),
        )
    )
    joined = peak_demand.join(
        idle_vehicles.groupBy(*POOL_KEY).count(), POOL_KEY, "left"
    )
    return joined.select(
        *POOL_KEY,
        "need",
        "needed_by",
        (zero_if_null("count") - F.col("peak_reserved")).alias("spare"),
    )


def _solve_min_cost_transfers(positions: DataFrame, lanes: DataFrame) -> DataFrame:
    origins = positions.where("spare > 0").select(
        F.col("branch_id").alias("origin_id"), "vehicle_class", "spare"
    )
    destinations = positions.where("need > 0").select(
        F.col("branch_id").alias("destination_id"), "vehicle_class", "need", "needed_by"
    )
    fallback_price = F.coalesce(
        lanes.agg(F.max("price")).scalar() * UNKNOWN_LANE_COST_FACTOR,
        F.lit(DEFAULT_LANE_COST_PESOS),
    )
    candidate_lanes = (
        origins.join(destinations, "vehicle_class")
        .join(lanes, ["origin_id", "destination_id"], "left")
        .withColumns(
            {
                "lane_logged": F.isnotnull("price"),
                "price": F.coalesce("price", fallback_price),
            }
        )
    )
    schema = StructType(list(candidate_lanes.schema)).add("units", "long")
    return (
        candidate_lanes.groupBy("vehicle_class")
        .applyInPandas(transport.load_lanes, schema)
        .where("units > 0")
    )
