"""Charge code mappings for billing, accounting and commissions. Lookups require an exact match."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import (
    ColumnOrName,
    as_column,
    collection_literal,
    is_true,
    map_lookup,
)

BASE_RATE = "TARIFA"
OTHER = "OTROS"

# Codes that appear on contracts but have no confirmed meaning.
UNCONFIRMED_CODES = ("D9", "X", "BS", "NV", "FC", "RU", "DV", "RF")

# Known charge codes and their descriptions, grouped by category.
CHARGE_CODES = {
    BASE_RATE: {"T": "Time and mileage"},
    "CONTEXTO": {
        "Y": "Location fee",
        "OW": "One-way fee",
        "OH": "Out of hours",
        "AE": "Under-25 surcharge",
        "DL": "Delivery",
        "CO": "Collection after the rental",
        "CL": "Collection of the vehicle",
    },
    "COBERTURA": {
        "BF": "Full coverage",
        "LD": "Loss damage waiver",
        "SL": "Supplemental liability",
    },
    "EXTRA": {
        "AD": "Second person allowed to drive",
        "CS": "Child seat",
        "BC": "Road assistance",
        "UP": "Class upgrade",
        "PF": "Prepaid fuel",
        "VA": "Vehicle wash",
    },
    "AJUSTE": {"FI": "Administration fee", "PP": "Prepaid difference"},
    "PENALIZACION": {"DC": "Damage charge", "RL": "Late return"},
    OTHER: {"OT": "Miscellaneous", **dict.fromkeys(UNCONFIRMED_CODES)},
}

# Codes on which an advisor earns commission.
COMMISSION_CODES = ("AD", "BF", "LD", "BS", "UP", "CS", "BC", "PF", "SL")

# Accounting groups in report order. ADICIONALES is the default for unlisted codes.
LEDGER_GROUPS = {
    "VENTAS": ("T",),
    "COBERTURAS": ("BF", "LD", "SL"),
    "ADICIONALES": (),
    "TAX (Y)": ("Y",),
}


def _lookup_code_group(
    code: ColumnOrName, groups: Mapping[str, Iterable[str]]
) -> Column:
    return map_lookup(
        code, {member: name for name, members in groups.items() for member in members}
    )


def category(code: ColumnOrName = "charge_code") -> Column:
    """Return the category of a charge code, or null if the code is unknown."""
    return _lookup_code_group(code, CHARGE_CODES)


def description(code: ColumnOrName = "charge_code") -> Column:
    """Return the description of a charge code, or null if the code is unknown or unconfirmed."""
    return map_lookup(
        code,
        {
            known_code: label
            for codes in CHARGE_CODES.values()
            for known_code, label in codes.items()
        },
    )


def ledger_group(code: ColumnOrName = "charge_code") -> Column:
    return F.coalesce(_lookup_code_group(code, LEDGER_GROUPS), F.lit("ADICIONALES"))


def earns_commission(code: ColumnOrName = "charge_code") -> Column:
    return is_true(as_column(code).isin(*COMMISSION_CODES))


def collect_extra_codes(code: ColumnOrName = "charge_code") -> Column:
    """Aggregate a group's distinct known non-base-rate codes into a sorted, comma-separated string; null if none.

    Codes are tracked in a bitmask, so the aggregation buffer is a single integer.
    """
    extra_codes = sorted(
        extra
        for name, codes in CHARGE_CODES.items()
        if name != BASE_RATE
        for extra in codes
    )
    bitmask = F.bit_or(
        map_lookup(
            code, {extra: 1 << bit for bit, extra in enumerate(extra_codes)}, "bigint"
        )
    )
    present_codes = F.filter(
        collection_literal(extra_codes, "array<string>"),
        lambda _, bit: F.getbit(bitmask, bit) == 1,
    )
    return F.when(bitmask.isNotNull(), F.array_join(present_codes, ", "))


def if_base(value: ColumnOrName) -> Column:
    """Return the value if the charge line's ``category`` is the base rate, otherwise null."""
    return F.when(F.col("category") == BASE_RATE, as_column(value))


def if_extra(value: ColumnOrName) -> Column:
    """Return the value if ``category`` is known and not the base rate. Unknown codes are neither base nor extra."""
    return F.when(F.col("category") != BASE_RATE, as_column(value))
