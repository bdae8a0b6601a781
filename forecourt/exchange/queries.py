"""Exchange rate tables and reports, computed from a directory of extracts or a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.exchange import rates
from forecourt.plans.model import open_model
from forecourt.selection import SELECT_ALL, Selection
from forecourt.settings import DEFAULT_SETTINGS, Settings


def daily_fx_rates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store and return one official rate per day. Days under two ranges are stored as ``contested_rate_days``."""
    model = open_model(spark, data_dir, settings, warehouse_dir)
    daily_rates = model.store("daily_fx_rates")
    rates.require_one_rate_per_day(daily_rates)
    model.store_report(
        "contested_rate_days", rates.find_overlapping_rate_days(daily_rates)
    )
    return daily_rates.drop("ranges")


def fx_variance(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each USD contract's net amount at the official rate minus its net amount at the source system's rate."""
    model = open_model(spark, data_dir, settings)
    return rates.compute_rate_variance(
        model.dollar_contracts(selection), model.daily_fx_rates
    )


def fx_as_of_capture(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the official rate as of each invoice's capture date, in local time."""
    model = open_model(spark, data_dir, settings)
    local_day = rates.local_day("captured_at", settings.utc_offset_hours)
    capture_dates = model.invoices.select("invoice_id", local_day.alias("local_day"))
    return rates.join_rate_as_of(
        capture_dates, model.daily_fx_rates, "local_day", settings.calendar
    )
