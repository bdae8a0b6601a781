import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.dates import Period
from forecourt.operators.conform import (
    SchemaMismatchError,
    cast_to_schema,
    convert_staged,
)
from forecourt.operators.hierarchy import resolve_roots
from forecourt.operators.intervals import (
    explode_days,
    split_by_month,
    clip,
    count_by_day,
    day_mask,
    explode_day_mask,
)
from forecourt.operators.joins import broadcast_if_small, salted_join
from forecourt.operators.ordering import (
    with_running_aggregates,
    max_of,
    with_row_numbers,
    sum_of,
    top_n_per_group,
)
from forecourt.operators.reshape import aggregate_grouping_sets
from forecourt.operators.versions import newest
from forecourt.sources.readers import create_literal_df
from tests.support.compare import values
from tests.support.plans import (
    LARGE_DATA_CONFIG,
    configured,
    largest_task_share,
    physical_plan,
)

PERIOD = Period(date(2023, 12, 20), date(2024, 3, 10))


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(0, 6000, 1, 8).select(
        "id", key.alias("key"), F.pmod(F.hash("id"), F.lit(40)).alias("score")
    )


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONFIG):
        yield


def test_interval_operators_match_day_by_day_enumeration(spark):
    rng = random.Random(3)
    days = [PERIOD.start + timedelta(offset) for offset in range(-20, 110)]
    rows = [
        {
            "key": rng.choice([1, 2, 3]),
            "start": rng.choice([None] * 9 + days),
            "length": rng.randint(-2, 40),
        }
        for _ in range(30)
    ]
    for row in rows:
        row["end"] = (
            row["start"] + timedelta(row["length"])
            if row["start"] and row["length"] % 9
            else None
        )
    today = date(2024, 2, 29)
    expected = Counter(
        (row["key"], day)
        for row in rows
        for day in days
        if row["start"]
        and max(row["start"], PERIOD.start)
        <= day
        <= min(row["end"] or today, PERIOD.end)
    )
    intervals_df = clip(
        create_literal_df(spark, rows, "key int, start date, end date"),
        PERIOD,
        "start",
        "end",
        today,
    )
    masks_df = (
        split_by_month(intervals_df)
        .groupBy("key", "month")
        .agg(F.bit_or(day_mask()).alias("mask"))
    )

    assert Counter(values(explode_days(intervals_df), "key", "day")) == expected
    assert values(explode_day_mask(masks_df, "mask"), "key", "day") == sorted(expected)
    counts = values(count_by_day(intervals_df, ["key"], "open"), "key", "day", "open")
    assert counts == sorted((*key_day, count) for key_day, count in expected.items())


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_aggregates_match_window_functions(skewed, as_if_large, by):
    order = [F.desc("score"), "id"]
    sparse_id = F.when(F.col("id") % 701 == 0, F.col("id"))
    actual_df = with_running_aggregates(
        skewed, order, by, before=sum_of("score"), highest=max_of(sparse_id)
    )
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "id",
        F.coalesce(F.sum("score").over(window), F.lit(0)),
        F.max(sparse_id).over(window),
    )
    assert values(actual_df, "id", "before", "highest") == values(expected_df)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers_match_window_function_with_balanced_partitions(spark, skewed, by):
    order = [F.desc("score"), "id"]
    expected_df = skewed.select(
        "id", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    with configured(spark, LARGE_DATA_CONFIG | {"spark.sql.shuffle.partitions": "32"}):
        numbered_df = with_row_numbers(skewed, order, by)
        assert values(numbered_df, "id", "place") == values(expected_df)
        assert largest_task_share(numbered_df.filter("place > 0")) < 0.25


def test_top_n_and_latest_per_key_reduce_before_shuffle(skewed):
    for reduced_df in (
        top_n_per_group(skewed, ["id"], 2, by=["key"]),
        newest(skewed, ["key"], "id"),
    ):
        plan = physical_plan(reduced_df)
        assert "Partial" in plan[plan.index("Exchange") :]
    assert values(
        top_n_per_group(skewed.filter("key = 7"), ["id"], 2), "place", "id"
    ) == [(1, 0), (2, 3)]


def test_top_n_with_large_n_matches_window_function(skewed):
    expected_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    actual_df = top_n_per_group(skewed, ["id"], 1500, by=["key"])
    assert actual_df.dtypes == expected_df.dtypes and values(actual_df) == values(
        expected_df.filter("place <= 1500")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(300).select(
        (F.col("id") % 200).alias("key"), F.col("id").alias("other")
    )
    salted_df = salted_join(skewed, lookup_df, "key", how, spread_by="id", crowded=[7])
    assert values(salted_df) == values(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_null_and_hot_keys(spark, skewed, as_if_large):
    lookup_df = spark.range(500).withColumnRenamed("id", "key")
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.33
    assert (
        largest_task_share(
            salted_join(skewed, lookup_df, "key", spread_by="id", crowded=[7])
        )
        < 0.16
    )


def test_salted_join_lets_aqe_split_undeclared_hot_key(spark, skewed, as_if_large):
    lookup_df = spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, low_skew_thresholds):
        plain_df = skewed.join(lookup_df, "key", "left")
        salted_df = salted_join(skewed, lookup_df, "key", spread_by="id")
        assert values(plain_df) == values(salted_df)
    assert "skew=true" not in physical_plan(plain_df)
    assert "skew=true" in physical_plan(salted_df)


def test_broadcast_if_small_respects_size_limit(spark, skewed, as_if_large):
    lookup_df = spark.range(500).withColumnRenamed("id", "key")
    assert "BroadcastHashJoin" in physical_plan(
        skewed.join(broadcast_if_small(lookup_df), "key")
    )
    assert "BroadcastHashJoin" not in physical_plan(
        skewed.join(broadcast_if_small(lookup_df, limit=100), "key")
    )


def test_grouping_sets_distinguish_null_values_from_rollup_totals(spark):
    df = create_literal_df(
        spark, [{"branch": 1}, {"branch": None}, {"branch": None}], "branch int"
    )
    counts_df = aggregate_grouping_sets(
        df, {"BRANCH": ["branch"], "ALL": []}, F.count("*").alias("n")
    )
    assert values(counts_df) == [
        ("ALL", None, 3),
        ("BRANCH", None, 2),
        ("BRANCH", 1, 1),
    ]


def test_resolve_roots_follows_long_chains_and_returns_null_for_cycles(spark):
    parents = {node: node - 1 for node in range(300)} | {
        400: 400,
        401: 402,
        402: 401,
        403: 401,
        500: None,
    }
    nodes_df = create_literal_df(
        spark,
        [{"id": node, "up": parent} for node, parent in parents.items()],
        "id int, up int",
    )
    chain_rows = [(node, 0, node) for node in range(300)]
    cycle_rows = [(node, None, None) for node in range(400, 404)]
    assert values(resolve_roots(nodes_df, "id", "up")) == [
        *chain_rows,
        *cycle_rows,
        (500, 500, 0),
    ]


def test_cast_to_schema_converts_null_markers_and_rejects_invalid_input(spark):
    target_schema = StructType.fromDDL("amount int, note string")
    rows = [{"AMOUNT": text, "note": text} for text in ("7", "", "NaT")]
    df = create_literal_df(spark, rows, "note string, AMOUNT string")
    assert values(cast_to_schema(df, target_schema)) == [
        (None, ""),
        (None, "NaT"),
        (7, "7"),
    ]
    with pytest.raises(NumberFormatException):
        cast_to_schema(
            df.withColumn("AMOUNT", F.concat("note", F.lit("x"))), target_schema
        ).collect()
    with pytest.raises(SchemaMismatchError, match="note"):
        cast_to_schema(df.drop("note"), target_schema)


def test_convert_staged_reports_first_invalid_column_and_casts_valid_values(spark):
    raw_values = [
        ("1", "2024-02-29"),
        ("1.0", "2024-03-01"),
        ("2", "2023-02-29"),
        ("99999999999", "soon"),
    ]
    df = create_literal_df(
        spark,
        [{"n_text": n, "day_text": day} for n, day in raw_values],
        "n_text string, day_text string",
    )
    assert values(
        convert_staged(df, StructType.fromDDL("n int, day date")),
        "n",
        "day",
        "bad_column",
    ) == [
        (None, None, "n_text"),
        (None, date(2024, 3, 1), "n_text"),
        (1, date(2024, 2, 29), None),
        (2, None, "day_text"),
    ]
    with pytest.raises(SchemaMismatchError, match="price_text"):
        convert_staged(df, StructType.fromDDL("price int"))
