"""Tests for the shuffle volume and output file counts of loads and updates."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from forecourt.ingest.key_sync import KeySyncLoader, read_repaired_keys
from forecourt.ingest.mirrors import MirrorLoader
from forecourt.ingest.queries import ALL_TENANTS_SETTINGS
from forecourt.operators import id_sets
from forecourt.operators.differences import DELETE_FLAG
from forecourt.plans.layouts import LAYOUTS, with_month_partitions
from forecourt.sources.catalog import RENTAL_CHARGES
from forecourt.sources.layout import ranged
from forecourt.sources.readers import ParquetExtracts
from forecourt.streaming.state import get_updates
from tests.support.compare import values
from tests.support.plans import (
    LARGE_DATA_CONFIG,
    configured,
    physical_plan,
    rows_shuffled,
)
from tests.support.tables import list_data_files

LATER_TIMESTAMPS = dict.fromkeys(("updated_at", "landed_at"), datetime(2026, 8, 10))
WIDE_SHUFFLE_CONFIG = LARGE_DATA_CONFIG | {"spark.sql.shuffle.partitions": "12"}


def charge_lines(num_contracts: int) -> list[dict]:
    return [
        {"contract_id": i, "line_pos": position}
        for i in range(num_contracts)
        for position in range(2)
    ]


@pytest.mark.parametrize("buckets", [0, 12])
def test_upsert_shuffles_only_rows_matching_batch_ids(
    spark, warehouse, monkeypatch, buckets
):
    monkeypatch.setattr(id_sets, "MOST_LISTED", 2)
    table = warehouse.table("area/t", ranged(("id", "part"), buckets=buckets))
    df = spark.range(4000).selectExpr(
        "nullif(id DIV 2, 0) AS id", "id % 2 AS part", "'old' AS v"
    )
    with configured(spark, WIDE_SHUFFLE_CONFIG):
        table.replace(df)
    batch_df = df.filter("part = 1 AND (id < 5 OR id IS NULL)").withColumn(
        "v", F.lit("new")
    )
    with configured(spark, WIDE_SHUFFLE_CONFIG), rows_shuffled(
        spark
    ) as shuffle_counts, warehouse.unit_of_work("job") as work:
        table.upsert(batch_df.withColumn(DELETE_FLAG, F.col("id") == 4), work)
    assert max(shuffle_counts) < 40
    assert values(table.read().filter("v = 'new'"), "id", "part") == [
        (None, 1),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert (
        table.read().count()
        == table.read().select("id", "part").distinct().count()
        == 3999
    )


def test_repeated_upserts_keep_bucket_file_count_bounded(spark, warehouse):
    table = warehouse.table("area/t", ranged(("id",), buckets=1))
    with configured(spark, {"spark.sql.files.minPartitionNum": "64"}):
        for i in range(7):
            with warehouse.unit_of_work("job") as work:
                table.upsert(spark.range(i, i + 1), work)
    assert len(list_data_files(table)) <= 5 and values(table.read()) == [
        (i,) for i in range(7)
    ]


def test_daily_close_month_partitions_are_distributed_across_tasks(spark):
    days_df = spark.range(4000).selectExpr(
        "id % 4 AS branch_id", "date_add(date'2024-01-01', int(id DIV 4)) AS day"
    )
    layout = with_month_partitions(LAYOUTS["daily_close"])
    assignments = (
        layout.dealt_out(layout.with_folders(days_df))
        .select(*layout.folders, F.spark_partition_id())
        .collect()
    )
    assert (
        len({row[-1] for row in assignments})
        > spark.sparkContext.defaultParallelism / 2
    )
    assert len(set(assignments)) == len({row[:-1] for row in assignments})


def test_get_updates_shuffles_once_and_keeps_stored_version_on_tie(spark):
    stored_df = spark.range(4).selectExpr(
        "nullif(id, 0) AS key", "2L AS updated_at", "'stored' AS v"
    )
    versions = [(None, 3), (None, 3), (1, 1), (2, 2), (3, 4), (3, 5), (4, 1)]
    batch_df = spark.createDataFrame(versions, "key long, updated_at long").withColumn(
        "v", F.lit("new")
    )
    with configured(spark, WIDE_SHUFFLE_CONFIG):
        updates_df = get_updates(batch_df, stored_df, ["key"])
        assert physical_plan(updates_df).count("Exchange") == 1
        assert values(updates_df) == [(None, 3, "new"), (3, 5, "new"), (4, 1, "new")]


def test_full_load_shuffles_rows_once(spark, extracts, warehouse):
    source = ParquetExtracts(spark, extracts(rental_charges=charge_lines(1000)))
    with configured(spark, WIDE_SHUFFLE_CONFIG), rows_shuffled(spark) as shuffle_counts:
        (result,) = MirrorLoader(warehouse, ALL_TENANTS_SETTINGS).load(
            source, [RENTAL_CHARGES], full=True
        )
    assert result.rows_loaded == 2000 and sum(shuffle_counts) < 2100
    assert len(list_data_files(warehouse.table("mirrors/rental_charges"))) <= 12


def test_key_sync_compares_source_and_mirror_keys_in_one_shuffle(
    spark, extracts, warehouse
):
    lines = charge_lines(1000)
    MirrorLoader(warehouse, ALL_TENANTS_SETTINGS).load(
        ParquetExtracts(spark, extracts(rental_charges=lines[1:])),
        [RENTAL_CHARGES],
        full=True,
    )
    source = ParquetExtracts(
        spark, extracts(rental_charges=[*lines[:-1], lines[2] | LATER_TIMESTAMPS])
    )
    with configured(spark, WIDE_SHUFFLE_CONFIG), rows_shuffled(spark) as shuffle_counts:
        KeySyncLoader(warehouse, ALL_TENANTS_SETTINGS).load(source, [RENTAL_CHARGES])
    # The source is shuffled once to deduplicate versions, then source and mirror are shuffled for the comparison.
    assert sum(shuffle_counts) < 3 * 2000 + 100
    repairs = values(
        read_repaired_keys(warehouse, [RENTAL_CHARGES]),
        "document_id",
        "line_pos",
        "action",
    )
    assert repairs == [(0, 0, "INSERT"), (1, 0, "UPDATE"), (999, 1, "DELETE")]
