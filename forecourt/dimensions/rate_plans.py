"""Rate plans: point-in-time version lookup and hierarchy resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.functions.numbers import zero_if_null
from forecourt.operators.hierarchy import resolve_roots
from forecourt.operators.interval_join import interval_join
from forecourt.operators.joins import salted_join
from forecourt.operators.versions import newest
from forecourt.sources.folders import staged


def join_plan_at_booking(reservations: DataFrame, plans: DataFrame) -> DataFrame:
    """Join each reservation to every version of its rate plan in effect at booking time.

    A version is valid from ``valid_from`` (inclusive) to ``next_from`` (exclusive).
    """
    bookings = reservations.select("reservation_id", "rate_plan", "booked_at")
    versions = plans.drop("refers_to")
    joined = interval_join(
        bookings,
        versions,
        "rate_plan",
        "booked_at",
        "valid_from",
        "next_from",
        spread_by="reservation_id",
    )
    return joined.select(
        "reservation_id",
        "valid_from",
        "rate_plan",
        "booked_at",
        "plan_kind",
        "plan_name",
    )


def resolve_plan_families(plans: DataFrame, reservations: DataFrame) -> DataFrame:
    """Resolve each plan's root via its latest version's ``refers_to``, and count reservations per family."""
    roots = resolve_roots(
        newest(plans, ["rate_plan"], "valid_from"), "rate_plan", "refers_to"
    )
    booking_counts = reservations.groupBy("rate_plan").count()
    members = staged(
        roots.join(booking_counts, "rate_plan", "left").select(
            "rate_plan",
            *alias_columns(
                root_plan="root",
                depth=F.col("depth").cast("int"),
                reservations=zero_if_null("count"),
            ),
        )
    )
    family_totals = members.groupBy("root_plan").agg(
        F.sum("reservations").alias("family_reservations")
    )
    return salted_join(
        members, family_totals, "root_plan", spread_by="rate_plan"
    ).select(*members.columns, "family_reservations")
