"""Dimension tables for vehicle class codes and charge codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.charge_codes import CHARGE_CODES, UNCONFIRMED_CODES
from forecourt.functions.columns import alias_columns
from forecourt.functions.money import round_to_pesos
from forecourt.functions.numbers import zero_if_null
from forecourt.functions.vehicle_class import (
    has_air_conditioning,
    class_label,
    decode_class_code,
)
from forecourt.operators.reshape import union_all
from forecourt.sources.readers import create_literal_df


def decode_vehicle_classes(*tables: DataFrame) -> DataFrame:
    """Return each distinct ``vehicle_class`` in the given tables with its decoded attributes."""
    code_col = "vehicle_class"
    codes = union_all(table.select(code_col) for table in tables).dropna().distinct()
    return codes.select(
        code_col,
        *alias_columns(
            **decode_class_code(code_col),
            air_conditioning=has_air_conditioning(code_col),
            class_label=class_label(code_col),
        ),
    )


def build_charge_types(spark: SparkSession) -> DataFrame:
    """Build the lookup table of known charge codes."""
    rows = [
        {
            "charge_code": code,
            "description": description,
            "category": category,
            "confirmed": code not in UNCONFIRMED_CODES,
        }
        for category, codes in CHARGE_CODES.items()
        for code, description in codes.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "charge_code string, description string, category string, confirmed boolean",
    )


def summarize_code_usage(lines: DataFrame) -> DataFrame:
    """Full outer join known charge codes to their usage on charge lines, to reveal unused and unmapped codes."""
    usage = (
        lines.filter(F.isnotnull("charge_code"))
        .groupBy("charge_code")
        .agg(
            *alias_columns(
                lines=F.count("*"), amount_cop=F.sum(round_to_pesos("amount_local"))
            )
        )
    )
    all_codes = build_charge_types(lines.sparkSession).join(
        usage, "charge_code", "full"
    )
    return all_codes.withColumns(
        {
            "lines": zero_if_null("lines"),
            "amount_cop": round_to_pesos(zero_if_null("amount_cop")),
        }
    )
