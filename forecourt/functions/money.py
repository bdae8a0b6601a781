"""Exact monetary arithmetic. Amounts use decimal types throughout and round half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column
from forecourt.functions.numbers import total

USD = "USD"


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to two decimal places."""
    return as_column(amount).cast("decimal(28,2)")


def round_to_pesos(amount: ColumnOrName) -> Column:
    """Round an amount to whole pesos."""
    return as_column(amount).cast("decimal(28,0)")


def full_precision_pesos(amount: ColumnOrName) -> Column:
    """Cast a peso amount to the source system's scale of five decimal places."""
    return as_column(amount).cast("decimal(30,5)")


def to_pesos(amount: ColumnOrName, rate: ColumnOrName = "rate") -> Column:
    """Convert an amount to whole pesos. Reports convert and round each row before aggregating."""
    return round_to_pesos(as_column(amount) * as_column(rate))


def amount_if_usd(amount: ColumnOrName, currency: ColumnOrName = "currency") -> Column:
    """Return the amount if its currency is USD, otherwise null."""
    return F.when(as_column(currency) == USD, as_column(amount))


def add_vat(amount: ColumnOrName, vat_pct: Column | Decimal) -> Column:
    return round_to_cents(
        round_to_cents(amount) * (F.lit(vat_pct) * Decimal("0.01") + 1)
    )


def sum_cent_columns(*column_names: str) -> list[Column]:
    """Sum each column to two decimal places, keeping its name. Empty or all-null input gives 0."""
    return [round_to_cents(total(name)).alias(name) for name in column_names]


def sum_peso_columns(*column_names: str) -> list[Column]:
    """Sum each column to whole pesos, keeping its name. Empty or all-null input gives 0."""
    return [round_to_pesos(total(name)).alias(name) for name in column_names]
