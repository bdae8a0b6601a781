"""Build a globally sorted index of captures with an external merge sort.

Each task sorts its captures into runs of bounded size and splits them at shared range boundaries (splitters). All run
segments of a key range are shuffled to one task, which merges them with a loser tree. Splitters are full sort keys,
so a heavily captured URL is spread over as many ranges as needed instead of causing skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, alias_columns
from forecourt.llm.loser_tree import merge_order
from forecourt.llm.shuffles import get_shuffle_partitions
from forecourt.llm.words import counts_to_offsets, ranges, run_starts
from forecourt.llm.workers import ColumnBatch, map_groups, ship_package
from forecourt.operators.joins import broadcast_if_small
from forecourt.operators.ordering import with_row_numbers
from forecourt.sources.folders import staged

ENTRY_COLUMNS = (
    "captured_at",
    "page_id",
    "url",
    "record_type",
    "payload_bytes",
    "payload_digest",
    "refers_to",
    "archive",
    "offset",
    "length",
)

# Capture groups: host, non-default port, path and query.
_URL_PATTERN = (
    r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)\.?(?::(?:80|443)?|(:\d+))?(?=[/?#]|\z)([^?#]*)\??([^#]*)"
)
_SAMPLES_PER_RANGE = 32


def url_key(url: ColumnOrName) -> Column:
    """The form under which the spellings of an address meet and a site's pages sort together: ``org,example)/a?b=1``.

    It is in lower case, has the host's labels reversed and the query's parameters sorted, and lacks scheme, user,
    ``www``, default port, closing slash and fragment. Text that is no URL is just put in lower case, and null is empty.
    """
    lower_url = F.coalesce(F.lower(url), F.lit(""))
    host, port, path, query = (
        F.regexp_extract(lower_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.concat(
        F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")
    )
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.when(query != "", sorted_query).otherwise(""),
    )
    return F.when(lower_url.rlike(_URL_PATTERN), key).otherwise(lower_url)


def build_capture_index(captures: DataFrame, run_rows: int = 200_000) -> DataFrame:
    """Return every capture with its ``url_key``, global ``position`` and ``capture_no`` within that key.

    Both numbers are 1-based and ordered by ``url_key``, ``captured_at``, ``page_id``, ``archive`` and ``offset``, nulls
    first. Duplicate rows get consecutive numbers, input columns outside `ENTRY_COLUMNS` are dropped, and empty input
    gives an empty index. Each task holds about `run_rows` entries in memory during both the sort and the merge.
    """
    entries_df = captures.select(url_key("url").alias("url_key"), *ENTRY_COLUMNS)
    keyed_df = staged(entries_df.withColumn("key", _sort_key()))
    ship_package(keyed_df.sparkSession)
    segments_df = keyed_df.mapInArrow(
        partial(
            _partition_sorted_runs,
            _sample_range_boundaries(keyed_df, run_rows),
            run_rows,
        ),
        f"range long, piece array<{keyed_df.schema.simpleString()}>",
    )
    schema = f"range long, position long, capture_no long, {keyed_df.drop('key').schema.toDDL()}"
    merged_df = staged(map_groups(segments_df, ["range"], _merge, schema))
    return _add_global_row_numbers(merged_df).select(
        "position", "url_key", "capture_no", *ENTRY_COLUMNS
    )


def _sort_key() -> Column:
    """Build the binary sort key. Fields are separated by two zero bytes, and zero bytes within a field are escaped."""

    def to_sortable_hex(col_name: str) -> Column:
        return F.lpad(
            F.hex(F.col(col_name).cast("long").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0"
        )

    fields = (
        "url_key",
        F.col("captured_at").cast("string"),
        to_sortable_hex("page_id"),
        "archive",
        to_sortable_hex("offset"),
    )
    escaped = (
        F.replace(F.coalesce(field, F.lit("")), F.lit("\0"), F.lit("\0\1"))
        for field in fields
    )
    return F.concat_ws("\0\0", *escaped).cast("binary")


def _sample_range_boundaries(keyed_df: DataFrame, run_rows: int) -> list[bytes]:
    """Return the lower bound of every range but the first. The bounds are selected from a sample on the executors."""
    rows_per_range = min(
        run_rows, keyed_df.count() // get_shuffle_partitions(keyed_df) + 1
    )
    sample_interval = max(1, rows_per_range // _SAMPLES_PER_RANGE)
    sample_df = with_row_numbers(
        keyed_df.select("key").filter(F.xxhash64("key") % sample_interval == 0), ["key"]
    )
    boundaries_df = sample_df.filter(
        F.col("place") % (rows_per_range // sample_interval) == 0
    )
    return sorted({bytes(row.key) for row in boundaries_df.collect()})


def _partition_sorted_runs(
    splitters: list[bytes], run_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the batches into runs and range-partition them, emitting one row per run and range that it overlaps."""
    for run in _iter_sorted_runs(batches, run_rows):
        range_ids = np.searchsorted(
            np.array(splitters, object), run.field("key").to_numpy(False), side="right"
        )
        starts = run_starts(range_ids)
        segments = pa.ListArray.from_arrays(
            np.append(starts, len(run)).astype(np.int32), run
        )
        yield pa.record_batch({"range": range_ids[starts], "piece": segments})


def _iter_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_rows: int
) -> Iterator[pa.StructArray]:
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), run_rows):
            buffer.append(batch.slice(start, run_rows).to_struct_array())
            if sum(map(len, buffer)) >= run_rows:
                yield pa.concat_arrays(buffer).sort(by="key")
                buffer = []
    if buffer:
        yield pa.concat_arrays(buffer).sort(by="key")


def _merge(of_range: pa.Table) -> ColumnBatch:
    """Merge the sorted segments of one range and assign row numbers local to that range."""
    segments = of_range["piece"].combine_chunks()
    entries = segments.flatten()
    offsets = counts_to_offsets(segments.value_lengths().to_numpy()).tolist()
    merged = pa.RecordBatch.from_struct_array(
        entries.take(list(merge_order(entries.field("key").to_pylist(), offsets)))
    )
    captures_per_url = np.diff(
        run_starts(merged["url_key"].to_numpy(False)), append=len(merged)
    )
    return {
        **dict(zip(merged.schema.names, merged.columns)),
        "range": np.full(len(merged), of_range["range"][0].as_py()),
        "position": np.arange(1, len(merged) + 1),
        "capture_no": ranges(1, captures_per_url),
    }


def _add_global_row_numbers(merged_df: DataFrame) -> DataFrame:
    """Convert range-local row numbers to global ones. The cumulative sums only use the last row of each range."""
    last_rows_df = merged_df.groupBy("range").agg(
        F.max(F.struct("position", "url_key", "capture_no")).alias("last")
    )
    offsets_df = last_rows_df.select(
        *alias_columns(
            range=F.col("range") + 1,
            entries_before=F.sum("last.position").over(Window.orderBy("range")),
            open_key="last.url_key",
            captures_before=F.sum("last.capture_no").over(
                Window.partitionBy("last.url_key").orderBy("range")
            ),
        )
    )
    capture_offset = F.when(
        F.col("url_key") == F.col("open_key"), F.col("captures_before")
    )
    return merged_df.join(
        broadcast_if_small(staged(offsets_df)), "range", "left"
    ).withColumns(
        {
            "position": F.col("position") + F.zeroifnull("entries_before"),
            "capture_no": F.col("capture_no") + F.zeroifnull(capture_offset),
        }
    )
