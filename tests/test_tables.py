"""Tests for warehouse tables: upserts, partition rewrites and crash recovery."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from forecourt.operators.differences import DELETE_FLAG
from forecourt.operators.id_sets import collect_id_ranges
from forecourt.operators.ordering import with_row_numbers
from forecourt.sources.datasets import Dataset
from forecourt.sources.layout import Layout, ranged
from forecourt.sources.readers import create_literal_df
from forecourt.sources.warehouse import Table
from tests.support.compare import values
from tests.support.faults import (
    fail_first_task_attempt,
    stopping_at,
    stopping_within_write,
)
from tests.support.plans import LARGE_DATA_CONFIG, configured, physical_plan
from tests.support.tables import list_data_files, rewritten_partitions

LARGE_ID = 1 << 28
LAYOUTS = {
    "plain": Layout(("id",)),
    "ranged": ranged(("id",)),
    "bucketed": ranged(("id",), buckets=16),
}


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(
        spark, [{"id": id_, "v": v} for id_, v in pairs], "id bigint, v string"
    )


def upsert(table: Table, batch_df) -> None:
    with table.warehouse.unit_of_work("job") as work:
        table.upsert(batch_df.withColumn(DELETE_FLAG, F.col("v") == "gone"), work)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_upsert_replaces_by_key_and_deletes(spark, warehouse, rows, layout):
    table = warehouse.table("area/t", LAYOUTS[layout])
    upsert(
        table,
        rows(
            (1, "a"), (2, "a"), (3, "a"), (None, "a"), (LARGE_ID, "a"), (-LARGE_ID, "a")
        ),
    )
    upsert(table, rows((2, "b"), (4, "b"), (None, "b")))
    upsert(table, rows((3, "gone"), (4, "c"), (LARGE_ID, "gone")))
    expected = [(None, "b"), (-LARGE_ID, "a"), (1, "a"), (2, "b"), (4, "c")]
    assert (
        values(table.read(by_bucket=True))
        == values(spark.read.parquet(table.folder.path), "id", "v")
        == expected
    )


def test_upsert_appends_null_keys_when_nulls_match_is_disabled(warehouse, rows):
    table = warehouse.table("area/t", Layout(key=("id",), nulls_match=False))
    for value in "abc":
        upsert(table, rows((None, value), (1, value)))
    assert values(table.read()) == [(None, "a"), (None, "b"), (None, "c"), (1, "c")]


def test_reads_and_rewrites_only_affected_id_range_partitions(warehouse, rows):
    table = warehouse.table("area/t", LAYOUTS["ranged"])
    upsert(table, rows((5, "a"), (6, "a"), (5 + LARGE_ID, "a"), (-5, "a")))
    files_before = list_data_files(table)
    upsert(table, rows((5, "b")))
    assert rewritten_partitions(table, files_before) == {"_id_range=0"}
    pruned_df = table.read(ranges=collect_id_ranges(rows((5, "")), "id"))
    assert values(pruned_df) == [(5, "b"), (6, "a")]
    assert "PartitionFilters: []" not in physical_plan(
        pruned_df
    ) and "Join" not in physical_plan(pruned_df)


@pytest.mark.parametrize("step", ["overwrite_with_nothing", "describe"])
def test_next_unit_of_work_completes_interrupted_publish(warehouse, rows, step):
    table = warehouse.table("area/t", LAYOUTS["ranged"])
    log_table = warehouse.table("area/log")
    upsert(table, rows((1, "a"), (LARGE_ID, "a")))
    with stopping_at(Dataset, step), warehouse.unit_of_work("job", "second") as work:
        table.upsert(
            rows((1, "b"), (LARGE_ID, "gone")).withColumn(
                DELETE_FLAG, F.col("v") == "gone"
            ),
            work,
        )
        log_table.append(rows((2, "logged")), work)
        assert (values(table.read()), values(table.read(after=work))) == (
            [(1, "a"), (LARGE_ID, "a")],
            [(1, "b")],
        )
    assert not log_table.exists()
    with warehouse.unit_of_work("job", "second") as retry:
        assert retry.is_done
    assert (values(table.read()), values(log_table.read()), table.version()) == (
        [(1, "b")],
        [(2, "logged")],
        2,
    )


def test_batches_are_appended_exactly_once_after_crash_in_any_metadata_write(
    warehouse, rows
):
    log_table = warehouse.table("area/log").ensure("id bigint, v string")

    def append_batch(batch_id: int) -> None:
        with warehouse.unit_of_work("job", f"batch {batch_id}") as work:
            if not work.is_done:
                log_table.append(rows((batch_id, "logged")), work)

    for write_index, bytes_written in enumerate([0, 9, 0, 9, 9, 0]):
        with stopping_within_write(write_index, bytes_written):
            append_batch(write_index)
        append_batch(write_index)
    assert values(log_table.read(), "id") == [(batch_id,) for batch_id in range(6)]


def test_json_file_stays_readable_after_repeated_partial_writes(warehouse):
    folder = warehouse.folder
    folder.write_json("state.json", "first")
    for write_index, value, expected in [
        (0, "second", "first"),
        (1, "third", "third"),
        (0, "fourth", "third"),
    ]:
        with stopping_within_write(write_index, kept_bytes=3):
            folder.write_json("state.json", value)
        assert folder.read_json("state.json") == expected
    folder.write_json("state.json", "fifth")
    # Deliberately truncate the file without updating the file system's checksum.
    Path(folder.path, "state.json").write_text('"fi')
    assert folder.read_json("state.json") == "fifth"


def test_failed_unit_of_work_leaves_tables_unchanged_and_no_staged_files(
    warehouse, rows
):
    table = warehouse.table("area/t")
    other_table = warehouse.table("area/other")
    table.replace(rows((1, "old")))
    with pytest.raises(SparkRuntimeException), warehouse.unit_of_work("job") as work:
        other_table.append(rows((3, "new")), work)
        table.replace(
            rows((2, "new")).withColumn("v", F.raise_error("v").cast("string")), work
        )
    assert values(table.read()) == [(1, "old")] and not other_table.exists()
    table.replace(table.read().withColumn("v", F.upper("v")))
    assert values(table.read()) == [(1, "OLD")]
    assert not list(Path(warehouse.folder.path, "_work").rglob("*.parquet"))


def test_replace_refuses_to_overwrite_non_table_folder(warehouse, rows):
    table = warehouse.table("area/t")
    table.folder.publish_text("notes.txt", "somebody's")
    with pytest.raises(FileExistsError, match="not one of this warehouse's tables"):
        table.replace(rows((1, "a")))
    assert table.folder.read_text("notes.txt") == "somebody's"


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse):
    with configured(spark, LARGE_DATA_CONFIG):
        numbered_df = with_row_numbers(
            fail_first_task_attempt(spark.range(0, 400, 1, 4)), [F.desc("id")]
        )
        stored_df = warehouse.table("area/t").replace(
            fail_first_task_attempt(numbered_df)
        )
    assert values(stored_df) == [(id_, 400 - id_) for id_ in range(400)]


def test_ensure_creates_empty_table_and_adds_new_columns(warehouse, rows):
    table = warehouse.table("area/t", Layout(partition_by=("id",))).ensure(
        "id bigint, v string"
    )
    assert (
        table.read().dtypes == [("id", "bigint"), ("v", "string")]
        and table.read().isEmpty()
    )
    for batch_df in (rows((1, "a"), (None, "b")), rows((None, "c"))):
        with warehouse.unit_of_work("job") as work:
            table.append(batch_df, work)
    assert values(table.ensure("extra boolean").read()) == [
        (None, "b", None),
        (None, "c", None),
        (1, "a", None),
    ]
