"""Test that join cost scales with output size rather than input size or data skew."""

import random
import re
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.billing.summary import contract_totals
from forecourt.dimensions.rate_plans import join_plan_at_booking
from forecourt.ingest.mirrors import Mirror, MirrorLoader
from forecourt.operators.heavy_hitters import HeavyHitters
from forecourt.operators.id_sets import IdSet
from forecourt.operators.interval_join import join_on_bins
from forecourt.operators.joins import skew_join
from forecourt.operators.spans import merged
from forecourt.plans.model import open_model, build_warehouse_model
from forecourt.settings import DEFAULT_SETTINGS
from forecourt.sources.catalog import RENTAL_CHARGES
from forecourt.sources.readers import ParquetExtracts
from tests.support.compare import values
from tests.support.plans import (
    LARGE_DATA_CONFIG,
    configured,
    largest_task_share,
    physical_plan,
    rows_shuffled,
    count_executed_scans,
)

NO_JOIN_OPTIMIZATION_CONFIG = {
    **LARGE_DATA_CONFIG,
    "spark.sql.adaptive.skewJoin.enabled": "false",
}
AS_OF_JOIN_COLUMNS = ("rate_plan", "booked_at", "valid_from", "next_from")


@pytest.mark.parametrize(
    "conditions", [{}, LARGE_DATA_CONFIG], ids=["broadcast", "shuffled"]
)
def test_join_plan_at_booking_matches_nested_loop_join(spark, extracts, conditions):
    rng = random.Random(1)
    offsets = [
        timedelta(0),
        timedelta(microseconds=1),
        *(timedelta(seconds=2**power) for power in range(0, 34, 3)),
    ]
    times = [
        datetime(1969, 12, 31, 23, 59, 59) + forward - backward
        for forward in offsets
        for backward in offsets[:6]
    ]
    plans = [
        {
            "rate_plan": plan,
            "valid_from": start,
            "next_from": rng.choice([None, start, *rng.sample(times, 4)]),
        }
        for plan in "AB"
        for start in rng.sample(sorted(set(times)), 40)
    ]
    bookings = [
        {
            "reservation_id": i,
            "rate_plan": rng.choice(["A", "A", "B", "a", None]),
            "booked_at": time,
        }
        for i, time in enumerate([None, *times] * 2)
    ]
    expected = [
        (booking["reservation_id"], plan["valid_from"])
        for booking in bookings
        for plan in plans
        if booking["rate_plan"] == plan["rate_plan"] and booking["booked_at"]
        if plan["valid_from"]
        <= booking["booked_at"]
        < (plan["next_from"] or datetime.max)
    ]
    model = open_model(spark, extracts(reservations=bookings, rate_plans=plans))
    with configured(spark, conditions):
        actual = values(
            join_plan_at_booking(model.fact_reservations, model.rate_plans),
            "reservation_id",
            "valid_from",
        )
    assert actual == sorted(expected) and len(actual) > 500


def test_binned_join_limits_candidates_per_booking_for_hot_key_with_many_versions(
    spark,
):
    time_expr = "timestamp_ntz'2015-01-01' + make_dt_interval"
    next_from_expr = (
        f"IF(id % 2000 = 0, NULL, {time_expr}(id + 1 + id % 2)) AS next_from"
    )
    versions_df = spark.range(4000).selectExpr(
        "'HOT' AS rate_plan", f"{time_expr}(id) AS valid_from", next_from_expr
    )
    bookings_df = spark.range(20_000).selectExpr(
        "id", "'HOT' AS rate_plan", f"{time_expr}(0, id * 4) AS booked_at"
    )
    with configured(spark, NO_JOIN_OPTIMIZATION_CONFIG):
        candidates_df = join_on_bins(
            bookings_df, versions_df, *AS_OF_JOIN_COLUMNS, spread_by="id"
        )
        assert (
            20_000 < candidates_df.count() < 8 * 20_000
            and largest_task_share(candidates_df) < 0.16
        )


def test_approximate_id_set_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-3000, 3000).selectExpr("id * 50 AS id")
    probe_df = spark.range(-2_000_000, 2_000_000, 10)
    for max_words, max_false_positives in ((6000, 40), (1500, 1500)):
        matched_df = probe_df.filter(
            IdSet.of(ids_df.union(ids_df), "id", max_words).may_hold("id")
        )
        membership_counts = Counter(
            row.id % 50 == 0 and -150_000 <= row.id < 150_000
            for row in matched_df.collect()
        )
        assert (
            membership_counts[True] == 6000
            and membership_counts[False] < max_false_positives
        )


def test_contract_lookup_shuffle_scales_with_requested_ids_not_table_size(
    spark, extracts
):
    contracts = [{"contract_id": contract_id} for contract_id in range(15_000)]
    lines = [
        contract | {"line_pos": position, "amount": 5}
        for contract in contracts
        for position in range(3)
    ]
    model = open_model(spark, extracts(rentals=contracts, rental_charges=lines))
    requested_ids_df = spark.range(0, 15_000, 14, 1).selectExpr("id AS contract_id")
    with configured(spark, NO_JOIN_OPTIMIZATION_CONFIG), rows_shuffled(
        spark
    ) as shuffle_counts:
        totals = dict(
            values(model.contracts_among(requested_ids_df), "contract_id", "gross_usd")
        )
    assert totals.keys() >= set(range(0, 15_000, 14)) and set(totals.values()) == {15}
    assert 3 * 1072 <= max(shuffle_counts) < 3 * 1100


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 4))), st.integers(1, 4))
def test_merged_spans_cover_input_spans(start_length_pairs, max_spans):
    def expand(spans):
        return {value for first, last in spans for value in range(first, last + 1)}

    spans = [(start, start + length) for start, length in start_length_pairs]
    assert (
        expand(merged(spans)) == expand(spans) <= expand(merged(spans, max_spans))
        and len(merged(spans, max_spans)) <= max_spans
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 3) | st.integers(0, 50))))
def test_merged_heavy_hitters_undercount_within_error_bound(batches):
    summaries = (HeavyHitters(Counter(batch)) for batch in batches)
    summary = reduce(HeavyHitters.merged, summaries, HeavyHitters(counters=4))
    exact = Counter(sum(batches, []))
    assert len(summary.counts) <= 4
    assert all(
        0 <= count - summary.counts.get(key, 0) <= exact.total() / 5
        for key, count in exact.items()
    )


def test_mirror_salts_hot_key_accumulated_across_loads_without_extra_scan(
    spark, extracts, warehouse
):
    days = [datetime(2026, 8, day) for day in (1, 2, 3)]
    lines = [
        {
            "contract_id": 7 if i % 3 == 0 else 2**30 + i,
            "serial_no": i,
            "revision": int(i < 700),
        }
        | dict.fromkeys(("updated_at", "landed_at"), days[i // 600])
        for i in range(1800)
    ]
    source_dir = extracts(rental_charges=lines)
    skew_settings = replace(DEFAULT_SETTINGS, crowded_above=250)
    for day in days:
        MirrorLoader(warehouse, skew_settings).load(
            ParquetExtracts(spark, source_dir), [RENTAL_CHARGES], as_of=day
        )
    assert Mirror(warehouse, RENTAL_CHARGES).frequent("contract_id").above(250) == {
        7: 600
    }

    with configured(spark, NO_JOIN_OPTIMIZATION_CONFIG):
        with rows_shuffled(spark) as eager_shuffle_counts:
            resolved_df = build_warehouse_model(
                warehouse, skew_settings
            ).rental_charges.resolved()
        assert (
            sum(eager_shuffle_counts) <= 8
            and count_executed_scans(resolved_df, "rental_charges", ending="]") == 1
        )
        assert largest_task_share(resolved_df.filter("is_live IS NOT NULL")) < 0.25
    assert values(resolved_df) == values(
        open_model(spark, source_dir).rental_charges.resolved()
    )


def test_skew_join_matches_plain_join(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    facts_df = spark.range(6000).select(key.alias("key"), "id")
    lookup_df = spark.range(0, 1000, 7).selectExpr(
        "id AS key", "IF(id % 2 = 0, NULL, id) AS value"
    )
    with configured(spark, NO_JOIN_OPTIMIZATION_CONFIG):
        assert values(skew_join(facts_df, lookup_df, "key", spread_by="id")) == values(
            facts_df.join(lookup_df, "key", "left")
        )


def test_skewed_party_join_is_balanced_without_aqe_skew_handling(spark, extracts):
    customer_ids = [
        1 if contract_id % 3 == 0 else contract_id for contract_id in range(3000)
    ]
    rentals = [
        {"contract_id": i, "customer_id": n, "agency_id": 5000 + n}
        for i, n in enumerate(customer_ids)
    ]
    kinds = ((0, "partner"), (5000, "agency"))
    parties = [
        {"party_id": offset + n, "party_kind": kind, "party_name": "A"}
        for offset, kind in kinds
        for n in range(999)
    ]
    with configured(spark, NO_JOIN_OPTIMIZATION_CONFIG):
        enriched_df = open_model(
            spark, extracts(rentals=rentals, parties=parties)
        ).contract_360
        for column in ("partner_name", "agency_name"):
            assert enriched_df.filter(F.isnotnull(column)).count() == sum(
                n < 999 for n in customer_ids
            )
        assert (
            largest_task_share(enriched_df.filter("agency_name IS DISTINCT FROM 'B'"))
            < 0.17
        )
        assert not re.search(
            r"hashpartitioning\((customer|agency)_id", physical_plan(enriched_df)
        )


def test_bucketed_lines_join_headers_and_aggregate_without_shuffle(spark, sample_dir):
    model = open_model(spark, sample_dir)
    columns = ("contract_id", "branch_id", "gross_usd", "net_usd")
    expected = values(model.contracts(), *columns)
    model.build(["fact_rentals", "fact_rental_charges"])
    with configured(spark, LARGE_DATA_CONFIG):
        joined_df = (
            model.rental_charges.live_lines_of(model.headers)
            .groupBy("contract_id", "branch_id")
            .sum("amount")
        )
        totals_df = contract_totals(model.rental_charges, model.headers)
        for plan in map(physical_plan, (joined_df, totals_df)):
            assert (
                "SortMergeJoin" in plan
                and plan.count("Bucketed: true") == 2
                and "Exchange" not in plan
            )
        assert values(totals_df, *columns) == expected


def test_materialized_hot_contract_avoids_bucketed_scan(spark, extracts):
    lines = [{"contract_id": i if i % 3 else 0, "serial_no": i} for i in range(3000)]
    model = open_model(
        spark,
        extracts(rental_charges=lines),
        replace(DEFAULT_SETTINGS, crowded_above=100),
    )
    model.build(["fact_rentals", "fact_rental_charges"])
    with configured(spark, NO_JOIN_OPTIMIZATION_CONFIG):
        joined_df = model.rental_charges.live_lines_of(model.headers, "left")
        assert joined_df.count() == 3000 and largest_task_share(joined_df) < 0.2
