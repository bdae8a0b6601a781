"""Daily vehicle availability: the status grid, the counter's planning board, and supply versus demand."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.fleet.overrides import MANUAL_STATUSES, VEHICLE_DAY_KEY
from forecourt.functions.columns import any_of, is_true, map_lookup, alias_columns
from forecourt.functions.dates import Period
from forecourt.functions.numbers import clip_lower
from forecourt.operators.intervals import explode_days, clip, count_by_day
from forecourt.operators.joins import salted_join
from forecourt.operators.ordering import with_row_numbers
from forecourt.operators.reshape import matrix
from forecourt.sources.catalog import PLACEHOLDER_VEHICLE_ID

RENTED = "RENTADO"
RESERVED = "RESERVADO"
AVAILABLE = "DISPONIBLE"
POOL_DAY_KEY = ("branch_id", "vehicle_class", "day")

# Sort order of vehicle classes on the planning board, and the classes excluded from each branch's board.
BOARD_CLASS_ORDER = (
    "EDMR",
    "SDMR",
    "CDMR",
    "IDAH",
    "SDAR",
    "CFAR",
    "IFAR",
    "SFAR",
    "RFAR",
)
HIDDEN_CLASSES = {5104: ("IDAR", "SDAR")}


def availability_grid(
    vehicles: DataFrame,
    rentals: DataFrame,
    reservations: DataFrame,
    manual_statuses: DataFrame,
    period: Period,
) -> DataFrame:
    """Return one row per fleet vehicle and day in the period, with the vehicle's status.

    The status precedence is manual override, rented, reserved, then available. `rentals` must be contract
    headers already clipped to the period. Where rentals or reservations overlap, the lowest ID is used.
    Reservations have no vehicle ID, so each one applies to every vehicle of its branch and class.
    """
    fleet = vehicles.filter(
        F.col("in_fleet") & (F.col("vehicle_id") != PLACEHOLDER_VEHICLE_ID)
    )
    period_days = F.explode(F.sequence(F.lit(period.start), F.lit(period.end)))
    rented_days = (
        explode_days(rentals)
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(
            *alias_columns(
                contract_id=F.min("contract_id"),
                advisor_id=F.min_by("advisor_id", "contract_id"),
                rented_as=F.min_by("reservation_id", "contract_id"),
            )
        )
    )
    reserved_days = (
        explode_days(get_open_reservations(reservations, period))
        .groupBy("branch_id", F.col("vehicle_class").alias("fleet_class"), "day")
        .agg(F.min("reservation_id").alias("booked_as"))
    )
    grid = fleet.select(
        "vehicle_id", period_days.alias("day"), "branch_id", "fleet_class"
    )
    grid = grid.join(rented_days, list(VEHICLE_DAY_KEY), "left").join(
        manual_statuses, list(VEHICLE_DAY_KEY), "left"
    )
    grid = salted_join(
        grid, reserved_days, ["branch_id", "fleet_class", "day"], spread_by="vehicle_id"
    )

    auto_status = F.when(F.isnotnull("contract_id"), RENTED).when(
        F.isnotnull("booked_as"), RESERVED
    )
    status_origin = F.when(F.isnotnull("manual_status"), "MANUAL").when(
        auto_status.isNotNull(), "AUTO"
    )
    return grid.select(
        *VEHICLE_DAY_KEY,
        "branch_id",
        "fleet_class",
        F.coalesce("manual_status", auto_status, F.lit(AVAILABLE)).alias("status"),
        status_origin.otherwise("DEFAULT").alias("origin"),
        "contract_id",
        "advisor_id",
        F.coalesce("rented_as", "booked_as").alias("reservation_id"),
    )


def build_planning_board(
    grid: DataFrame,
    month: Period,
    class_order: Sequence[str] = BOARD_CLASS_ORDER,
    hidden_classes: Mapping[int, Sequence[str]] = HIDDEN_CLASSES,
) -> DataFrame:
    """Pivot the grid to one row per vehicle, numbered within its branch, and one label column per day of the month."""
    is_hidden = any_of(
        (F.col("branch_id") == branch) & F.col("fleet_class").isin(*classes)
        for branch, classes in hidden_classes.items()
    )
    status_labels = {AVAILABLE: "", RESERVED: "RSV", **MANUAL_STATUSES}
    cell_label = F.coalesce(
        map_lookup("status", status_labels),
        F.left(F.col("advisor_id").cast("string"), F.lit(6)),
        F.right(F.col("contract_id").cast("string"), F.lit(6)),
    )
    day_cols = {
        month.start + timedelta(offset): f"d{offset + 1:02}"
        for offset in range(month.end.day)
    }
    visible_cells = grid.filter(~is_true(is_hidden)).withColumn("cell", cell_label)
    pivoted = matrix(
        visible_cells,
        ["vehicle_id", "branch_id", "fleet_class"],
        "day",
        day_cols,
        "cell",
        F.max,
    )
    priority = F.coalesce(
        F.array_position(F.lit(list(reversed(class_order))), F.col("fleet_class")),
        F.lit(0),
    )
    numbered = with_row_numbers(
        pivoted, [priority.desc(), "vehicle_id"], by=["branch_id"]
    )
    return numbered.select(
        "vehicle_id", "branch_id", "fleet_class", "place", *day_cols.values()
    )


def is_available() -> Column:
    """Return whether a grid row's vehicle can still be handed over on that day."""
    return F.col("status").isin(AVAILABLE, RESERVED)


def compute_supply_and_demand(
    grid: DataFrame, reservations: DataFrame, period: Period
) -> DataFrame:
    """Compare open reservations with available vehicles for each branch, class and day present in either input."""
    demand = count_by_day(
        get_open_reservations(reservations, period),
        ["branch_id", "vehicle_class"],
        "reserved",
    )
    supply = (
        grid.dropna(subset=["branch_id", "fleet_class"])
        .groupBy("branch_id", F.col("fleet_class").alias("vehicle_class"), "day")
        .agg(
            *alias_columns(fleet=F.count("*"), free_vehicles=F.count_if(is_available()))
        )
    )
    joined = demand.join(supply, list(POOL_DAY_KEY), "full").fillna(
        0, ["reserved", "fleet", "free_vehicles"]
    )
    return joined.withColumn(
        "shortfall", clip_lower(F.col("reserved") - F.col("free_vehicles"), 0)
    )


def get_open_reservations(reservations: DataFrame, period: Period) -> DataFrame:
    open_reservations = reservations.filter(F.col("status") == "Open").dropna(
        subset=["branch_id", "vehicle_class"]
    )
    return clip(open_reservations, period)
