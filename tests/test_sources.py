import sqlite3
from datetime import datetime
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.ingest.mirrors import Mirror, MirrorLoader
from forecourt.sources.catalog import TableSpec
from forecourt.sources.csv_export import export_csv, flatten_cells, read_latest_export
from forecourt.sources.folders import Folder, create_scratch_folder, staged
from forecourt.sources.key_ranges import (
    build_partition_predicates,
    compute_split_points,
)
from forecourt.sources.readers import JdbcSource, create_literal_df
from tests.support.awkward import TEXTS
from tests.support.compare import values
from tests.support.plans import largest_task_share, physical_plan


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(
        spark, [{"id": id_, "v": v} for id_, v in pairs], "id bigint, v string"
    )


def test_csv_export_round_trips_edge_case_text_and_replaces_previous_export(
    spark, rows, tmp_path
):
    folder = Folder(spark, tmp_path)
    df = rows(
        *enumerate([text for text in TEXTS if text] + [None, '"', "\\", "x" * 10_000])
    )
    export_csv(rows((1, "earlier")), folder)
    export_csv(df, folder)
    assert values(read_latest_export(folder, df.schema)) == values(df)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(min_size=1) | st.text('",\\\r\n\0\t #\ufeff', min_size=1),
        min_size=50,
        max_size=150,
    )
)
def test_csv_export_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    folder = Folder(spark, tmp_path_factory.mktemp("export"))
    records = [{"id": i, "inner": text, "last": text} for i, text in enumerate(texts)]
    df = create_literal_df(spark, records, "id int, inner string, last string")
    export_csv(df, folder)
    assert values(read_latest_export(folder, df.schema)) == [
        tuple(row.values()) for row in records
    ]


def test_flatten_cells_joins_arrays_and_nulls_non_finite_values(spark):
    df = spark.sql(
        "SELECT array(1, 2) ids, double('NaN') nan, double('-inf') low, 1.5d x, timestamp'2026-01-01' at"
    )
    assert values(flatten_cells(df)) == [
        ("1, 2", None, None, 1.5, datetime(2026, 1, 1))
    ]


def test_staging_writes_to_checkpoint_dir(spark, rows):
    (file,) = staged(rows((1, "a"))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "stage")


def test_jdbc_table_is_mirrored_with_partitioned_read(spark, warehouse, tmp_path):
    """Uses an in-memory Derby database embedded in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:upstream;create=true"
    upstream_df = spark.range(100).select(
        F.col("id").alias("DEPOT_ID"), (70 + F.col("id") % 2).alias("TENANT_CODE")
    )
    upstream_df.coalesce(1).write.jdbc(url, "ALL_DEPOTS")
    spec = TableSpec("depots", "depot_id bigint, tenant_code int", key=("depot_id",))
    source = JdbcSource(spark, url, tables={"depots": "ALL_DEPOTS"}, connections=4)

    assert "numPartitions=4" in physical_plan(source.read(spec))
    MirrorLoader(warehouse).load(source, [spec], full=True)
    assert values(Mirror(warehouse, spec).read(), "depot_id") == [
        (depot_id,) for depot_id in range(1, 100, 2)
    ]


def test_jdbc_reads_skewed_string_and_null_keys_once_in_balanced_partitions(
    spark, tmp_path
):
    """Uses an in-memory Derby database embedded in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:upstream;create=true"
    depot = F.when(F.col("id") % 3 == 0, "O'Hare").when(
        F.col("id") % 3 == 1, F.concat(F.lit("depot-"), F.col("id"))
    )
    upstream_df = spark.range(400).select(
        depot.alias("DEPOT"),
        F.nullif(F.col("id") * F.col("id"), F.lit(9)).alias("LINE"),
    )
    statement = spark._jvm.java.sql.DriverManager.getConnection(url).createStatement()
    statement.executeUpdate("CREATE TABLE DEPOT_LINES (DEPOT VARCHAR(20), LINE BIGINT)")
    upstream_df.fillna("").coalesce(1).write.jdbc(url, "DEPOT_LINES", "append")
    statement.executeUpdate("UPDATE DEPOT_LINES SET DEPOT = NULL WHERE DEPOT = ''")
    spec = TableSpec("depot_lines", "depot string, line bigint", key=("depot", "line"))
    result_df = JdbcSource(spark, url, connections=5).read(spec)
    assert (
        values(result_df) == values(upstream_df)
        and largest_task_share(result_df) == 1 / 5
    )


KEYS = st.lists(
    st.tuples(
        st.sampled_from([None, "", "a", "a", "b"]), st.none() | st.integers(-20, 20)
    ),
    unique=True,
)


@settings(deadline=None, database=None, derandomize=True)
@given(KEYS, KEYS, st.integers(1, 6))
def test_partition_predicates_are_balanced_and_cover_existing_and_new_rows_once(
    keys, new_keys, num_partitions
):
    conn = sqlite3.connect(":memory:")
    conn.execute("CREATE TABLE t (a, b)")
    conn.executemany("INSERT INTO t VALUES (?, ?)", keys)

    def fetch_key_at(predicate: str, offset: int) -> list | None:
        order_clause = f"ORDER BY a NULLS LAST, b NULLS LAST LIMIT 1 OFFSET {offset}"
        row = conn.execute(
            f"SELECT a, b FROM t WHERE {predicate} {order_clause}"
        ).fetchone()
        return row and [None if value is None else repr(value) for value in row]

    def fetch_row_ids(predicate: str) -> list[int]:
        return [
            row_id
            for (row_id,) in conn.execute(f"SELECT rowid FROM t WHERE {predicate}")
        ]

    predicates = build_partition_predicates(
        "ab", compute_split_points("ab", len(keys), num_partitions, fetch_key_at)
    )
    assert len(predicates) <= num_partitions and max(
        len(fetch_row_ids(p)) for p in predicates
    ) == -(-len(keys) // num_partitions)
    conn.executemany("INSERT INTO t VALUES (?, ?)", new_keys)
    assert sorted(sum(map(fetch_row_ids, predicates), [])) == fetch_row_ids("1 = 1")
    conn.close()
