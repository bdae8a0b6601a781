from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions.charge_codes import category, collect_extra_codes, ledger_group
from forecourt.functions.dates import Period
from forecourt.functions.grading import KpiThresholds
from forecourt.functions.money import round_to_pesos, to_pesos, add_vat
from forecourt.functions.numbers import mean, rounded_ratio
from forecourt.functions.text import trim_to_null
from forecourt.functions.vehicle_class import (
    has_air_conditioning,
    class_change,
    class_label,
)
from forecourt.sources.readers import create_literal_df
from tests.support.compare import to_decimals


def evaluate(spark, *expressions) -> tuple:
    return tuple(spark.range(1).select(*expressions).first())


def amount(text: str):
    return F.lit(Decimal(text))


cents = st.integers(-(10**18) + 1, 10**18 - 1) | st.integers(-1000, 1000)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(pairs=st.lists(st.tuples(cents, cents), min_size=20, max_size=60))
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs):
    def compute_expected(numerator: int, denominator: int) -> Fraction | None:
        if denominator == 0:
            return None
        quotient = Fraction(numerator, denominator) * 100
        return Fraction(
            floor(abs(quotient) + Fraction(1, 2)), 100 if quotient >= 0 else -100
        )

    rows = [{"n": Decimal(n).scaleb(-2), "d": Decimal(d).scaleb(-2)} for n, d in pairs]
    result_df = create_literal_df(
        spark, rows, "n decimal(28,2), d decimal(28,2)"
    ).select(rounded_ratio("n", "d"))
    assert [row[0] for row in result_df.collect()] == [
        compute_expected(*pair) for pair in pairs
    ]


def test_rounded_ratio_does_not_round_twice(spark):
    just_below_half = rounded_ratio(
        amount("49999999.99").cast("decimal(38,2)"), F.lit(10**10)
    )
    assert evaluate(
        spark, just_below_half, rounded_ratio(F.lit(-1), F.lit(200))
    ) == to_decimals("0.00", "-0.01")


def test_money_rounds_half_away_from_zero(spark):
    assert evaluate(
        spark,
        round_to_pesos(amount("2.5")),
        round_to_pesos(amount("-2.5")),
        round_to_pesos(amount("2.49999")),
    ) == (3, -3, 2)
    assert evaluate(spark, to_pesos(amount("694.92"), amount("3593.17"))) == (
        2_496_966,
    )
    assert evaluate(spark, add_vat(amount("0.50"), Decimal(19))) == to_decimals("0.60")


def test_mean_of_decimals_is_not_rounded(spark):
    df = create_literal_df(
        spark, [{"x": 1}, {"x": 0}, {"x": 0}, {"x": None}], "x decimal(18,2)"
    )
    assert df.agg(mean("x")).first()[0] == 1 / 3


def test_trim_to_null_strips_only_spaces(spark):
    texts = [" a b ", "   ", "\ta "]
    assert evaluate(spark, *[trim_to_null(F.lit(text)) for text in texts]) == (
        "a b",
        None,
        "\ta ",
    )


def test_charge_codes_match_exactly(spark):
    codes = [
        F.lit(code).cast("string") for code in ("T", "FI", "LD", "LD ", "bf", None)
    ]
    assert evaluate(spark, *map(category, codes)) == (
        "TARIFA",
        "AJUSTE",
        "COBERTURA",
        None,
        None,
        None,
    )
    assert evaluate(spark, *map(ledger_group, codes)) == (
        "VENTAS",
        "ADICIONALES",
        "COBERTURAS",
        *["ADICIONALES"] * 3,
    )


def test_extra_codes_are_deduplicated_and_sorted(spark):
    df = create_literal_df(
        spark,
        [{"charge_code": code} for code in "Y T AD ZZ Y X".split()],
        "charge_code string",
    )
    assert df.agg(collect_extra_codes()).first()[0] == "AD, X, Y"
    assert (
        df.filter("charge_code IN ('T', 'ZZ')").agg(collect_extra_codes()).first()[0]
        is None
    )


@pytest.mark.parametrize(
    ("code", "label", "cooled"),
    [
        ("EDMR", "Economy · 4-5 puertas · Manual · Gasolina", True),
        ("mbmn", "Mini · 2-3 puertas · Manual · Gasolina", False),
        ("ıFA?", "SUV · Automatica", None),
        ("1234", "1234", None),
        ("EDMR ", "EDMR ", None),
        ("", None, None),
    ],
)
def test_vehicle_class_is_decoded(spark, code, label, cooled):
    assert evaluate(
        spark, class_label(F.lit(code)), has_air_conditioning(F.lit(code))
    ) == (label, cooled)


def test_class_change_compares_size_ranks(spark):
    delivered_codes = [
        F.lit(code).cast("string")
        for code in ("SFAR", "RFAR", "SDAR", "GFAR", "", None)
    ]
    changes = evaluate(
        spark, *[class_change(F.lit("SFAR"), code) for code in delivered_codes]
    )
    assert changes == (
        "MATCH",
        "UPGRADE",
        "CAMBIO_LATERAL",
        "DOWNGRADE",
        "DOWNGRADE",
        None,
    )


def test_kpi_thresholds_are_inclusive(spark):
    thresholds = KpiThresholds(green=(80, 88), yellow=(70, 92))
    statuses = evaluate(
        spark,
        *[
            thresholds.light(F.lit(x).cast("double"))
            for x in (80, 88, 70, 92, 92.1, None)
        ],
    )
    assert statuses == ("green", "green", "yellow", "yellow", "red", "gray")


def test_period_bounds_are_inclusive():
    assert Period.looking_back(date(2026, 8, 15), 7) == Period(
        date(2026, 8, 8), date(2026, 8, 15)
    )
    assert Period.months_around(date(2024, 1, 31), 1) == Period(
        date(2023, 12, 1), date(2024, 2, 29)
    )
    assert Period.following(date(2026, 8, 15), 2) == Period(
        date(2026, 8, 16), date(2026, 8, 17)
    )
