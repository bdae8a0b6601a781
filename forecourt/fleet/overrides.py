"""Manually entered vehicle statuses, which override the rental system's status for a vehicle-day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import join_vehicle
from forecourt.functions.columns import is_true, alias_columns
from forecourt.functions.dates import Period
from forecourt.functions.text import trim_to_null
from forecourt.operators.differences import DELETE_FLAG
from forecourt.operators.intervals import explode_days, split_by_month, clip
from forecourt.operators.joins import salted_join
from forecourt.operators.versions import first_per_key
from forecourt.sources.journal import ACCEPTED, Journal
from forecourt.sources.layout import ranged
from forecourt.sources.warehouse import Warehouse

SET_ACTION = "set_status"
CLEAR_ACTION = "clear_status"
VEHICLE_DAY_KEY = ("vehicle_id", "day")

# Statuses that staff can set, mapped to their abbreviations on the planning board.
MANUAL_STATUSES = {
    "PYP": "PYP",
    "PYP_EXENTO": "EX",
    "TALLER": "TALL",
    "TRANSITO": "TRAN",
    "LAVADO": "LAV",
    "BLOQUEADO": "BLOQ",
}
OVERRIDE_SCHEMA = """vehicle_id bigint, day date, manual_status string, note string, branch_id bigint,
    posted_by string, posted_at timestamp_ntz"""


def validate_status_posts(posts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Deduplicate vehicle status form posts and add a ``verdict``: `ACCEPTED` or the rejection reason."""
    action = F.col("form_action")
    unique_posts = first_per_key(
        posts.filter(action.isin(SET_ACTION, CLEAR_ACTION)), ["post_id"], "posted_at"
    )
    verdict = (
        F.when(F.isnull("listed"), "UNKNOWN_VEHICLE")
        .when(F.isnull("from_day") | F.isnull("to_day"), "MISSING_DAY")
        .when(F.col("to_day") < F.col("from_day"), "REVERSED_RANGE")
        .when(
            (action == SET_ACTION)
            & ~is_true(F.col("manual_status").isin(*MANUAL_STATUSES)),
            "UNKNOWN_STATUS",
        )
        .otherwise(ACCEPTED)
    )
    return join_vehicle(
        unique_posts, vehicles, F.lit(True).alias("listed"), spread_by="post_id"
    ).select(
        "post_id",
        "posted_at",
        "posted_by",
        "form_action",
        "branch_id",
        "vehicle_id",
        "from_day",
        "to_day",
        "manual_status",
        "note",
        verdict.alias("verdict"),
    )


def compute_status_changes(
    validated_posts: DataFrame, stored_statuses: DataFrame
) -> DataFrame:
    """Return the net change per vehicle-day from the accepted posts; `DELETE_FLAG` marks cleared rows.

    Applied in chronological order, a set overwrites every field of an existing row except its branch, and a
    clear deletes the row. No replay is needed: the status comes from the latest post, and the branch from the
    first set after the latest clear, or from the stored row if there is one and it was not cleared.
    """
    accepted_posts = validated_posts.filter(F.col("verdict") == ACCEPTED)
    ranges = accepted_posts.withColumnsRenamed(
        {"from_day": "first_day", "to_day": "last_day"}
    )
    # A mistyped year can produce a range of millions of days, so repartition by month before exploding to avoid skew.
    monthly_ranges = split_by_month(ranges).repartition("post_id", "month")
    events = explode_days(monthly_ranges).withColumn(
        "turn", F.struct("posted_at", "post_id")
    )
    is_clear = F.col("form_action") == CLEAR_ACTION

    latest_clears = (
        events.filter(is_clear)
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(F.max("turn").alias("last_clear"))
    )
    events_since_clear = salted_join(
        events, latest_clears, VEHICLE_DAY_KEY, spread_by="post_id"
    ).filter(F.isnull("last_clear") | (F.col("turn") >= F.col("last_clear")))
    payload = F.struct(
        "manual_status",
        trim_to_null("note").alias("note"),
        "posted_by",
        "posted_at",
        is_clear.alias(DELETE_FLAG),
    )
    changes = events_since_clear.groupBy(*VEHICLE_DAY_KEY).agg(
        *alias_columns(
            entry=F.max_by(payload, "turn"),
            branch_id=F.min_by("branch_id", F.when(~is_clear, F.col("turn"))),
            cleared=F.bool_or(is_clear),
        )
    )
    stored_branches = stored_statuses.select(
        *VEHICLE_DAY_KEY, F.struct("branch_id").alias("kept")
    )
    branch_id = F.when(
        F.isnotnull("kept") & ~F.col("cleared"), F.col("kept.branch_id")
    ).otherwise(F.col("branch_id"))
    return changes.join(stored_branches, list(VEHICLE_DAY_KEY), "left").select(
        *VEHICLE_DAY_KEY, branch_id.alias("branch_id"), "entry.*"
    )


def resolve_statuses_in_period(
    period: Period, validated_posts: DataFrame, stored_statuses: DataFrame | None = None
) -> DataFrame:
    """Return the ``manual_status`` per vehicle-day in the period after applying the posts, without persisting it."""
    events = explode_days(
        clip(
            validated_posts.filter(F.col("verdict") == ACCEPTED),
            period,
            "from_day",
            "to_day",
        )
    )
    status = F.when(F.col("form_action") == SET_ACTION, F.col("manual_status"))
    latest_posts = events.groupBy(*VEHICLE_DAY_KEY).agg(
        F.max_by(status, F.struct("posted_at", "post_id")).alias("manual_status")
    )
    statuses = latest_posts.filter(F.isnotnull("manual_status"))
    if stored_statuses is None:
        return statuses
    unchanged = stored_statuses.filter(period.contains("day")).join(
        latest_posts, list(VEHICLE_DAY_KEY), "left_anti"
    )
    return statuses.unionByName(unchanged.select(*statuses.columns))


class StatusOverrideStore:
    """Manages the manual status table, keyed by vehicle and day, and the journal of its form posts."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            "desk/manual_status", ranged(VEHICLE_DAY_KEY, sort_by=("day",))
        )
        self.journal = Journal(warehouse, "status_posts", "post_id")

    def create(self) -> None:
        self.table.ensure(OVERRIDE_SCHEMA)

    def merge(self, posts: DataFrame, vehicles: DataFrame) -> None:
        """Upsert the changes from posts not yet in the journal, and record each post's validation result."""
        with self.table.warehouse.unit_of_work("statuses") as unit_of_work:
            self.create()
            validated_posts = unit_of_work.keep(
                validate_status_posts(self.journal.unseen(posts), vehicles)
            )
            self.table.upsert(
                compute_status_changes(validated_posts, self.table.read()), unit_of_work
            )
            self.journal.record(validated_posts, unit_of_work)
