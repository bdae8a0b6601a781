"""Dimension tables and rate plan reports, computed from a directory of extracts or a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.dimensions import codes, rate_plans
from forecourt.plans.model import open_model
from forecourt.settings import DEFAULT_SETTINGS, Settings


def calendar_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the calendar dimension with Spanish names, fixed-date holidays and daily handover counts."""
    return open_model(spark, data_dir, settings).calendar_days


def vehicle_class_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vehicle class in use, decoded into size, body, gearbox, fuel and a label."""
    return open_model(spark, data_dir).vehicle_class_decode


def charge_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every known or used charge code with its description, active rental line count and COP amount."""
    return codes.summarize_code_usage(
        open_model(spark, data_dir).rental_charges.live_lines()
    )


def rate_plan_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reservation with the rate plan version in effect at booking time."""
    model = open_model(spark, data_dir)
    return rate_plans.join_plan_at_booking(model.fact_reservations, model.rate_plans)


def rate_plan_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate plan with its root plan and the reservation counts for the plan and its family."""
    model = open_model(spark, data_dir)
    return rate_plans.resolve_plan_families(model.rate_plans, model.fact_reservations)
