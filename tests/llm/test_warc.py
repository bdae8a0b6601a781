"""Test WARC archives against an independent parser and the index against a plain sort. All pages are synthetic."""

import gzip
import io
import random
from collections import Counter
from datetime import datetime, timedelta
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from forecourt.llm import warc
from forecourt.llm.capture_index import build_capture_index, url_key
from forecourt.llm.loser_tree import merge_order
from forecourt.llm.queries import archived_pages
from forecourt.llm.warc import (
    CAPTURE_SCHEMA,
    DEFAULT_URL,
    fetch_payloads,
    list_archives,
    read_archives,
    write_archives,
)
from forecourt.llm.warc_records import DamagedArchive, serialise_record, read_records
from forecourt.sources.folders import staged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_definition,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, values
from tests.support.plans import LARGE_DATA_CONFIG, configured

PAGES_SCHEMA = "page_id long, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 2
)


def expected_summary(pages: list[tuple]) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first_id = min(
            (
                other_id
                for other_id, _, other_html in pages
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        record = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id != page_id
            else ("response", None)
        )
        rows.append((page_id, len(payload), sha256(payload).hexdigest(), *record))
    return rows


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=20))
def test_loser_tree_merge_matches_stable_sort(runs):
    keys = [key for run in runs for key in run]
    bounds = list(accumulate(map(len, runs), initial=0))
    assert list(merge_order(keys, bounds)) == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@pytest.mark.parametrize(
    "conditions", [{}, LARGE_DATA_CONFIG], ids=["broadcast", "shuffled"]
)
def test_edge_case_pages_round_trip(spark, tmp_path, conditions):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        RECORD_LIKE_PAYLOAD,
        random.Random(1).randbytes(1 << 20).hex(),
    ]
    pages = [
        (5 - i, f"http://example.org/{i}", html) for i, html in enumerate(texts * 2)
    ]
    pages += [
        pages[-2],
        pages[len(texts) - 2],
        (None, None, "é" * 50),
        (None, "", "y" * 200),
    ]
    pages += [(99, "http://example.org/a b\r\nWARC-Type: revisit", "z")]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, pages),
        "payload digest size date original revisit captured_at",
    )
    with configured(spark, conditions):
        archives_df = write_archives(
            pages_df.repartition(2), str(tmp_path), archive_bytes=2000
        )
    captures = read_archives(archives_df, with_payloads=True).collect()

    assert_same_rows(
        [tuple(capture[name] for name in SUMMARY_COLUMNS) for capture in captures],
        expected_summary(pages),
    )
    assert {DEFAULT_URL, "", "http://example.org/a%20b%0D%0AWARC-Type:%20revisit"} < {
        capture.url for capture in captures
    }
    sizes = dict(values(archives_df, "archive", "bytes"))
    assert len(sizes) > 3 and sizes == {
        str(file): file.stat().st_size for file in tmp_path.iterdir()
    }
    for capture in captures:
        gzip_member = Path(capture.archive).read_bytes()[
            capture.offset : capture.offset + capture.length
        ]
        warc_header, http_header, payload = (
            gzip.decompress(gzip_member).removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 2)
        )
        assert warc_header.startswith(
            f"WARC/1.1\r\nWARC-Type: {capture.record_type}".encode()
        )
        assert warc_header.endswith(
            f"Content-Length: {len(http_header) + 4 + len(payload)}".encode()
        )
        assert payload == (capture.payload or b"") and (capture.payload is None) == (
            capture.refers_to is not None
        )


def test_task_retry_after_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    write_partition = warc._write_partition

    def fail_first_attempt(*args):
        yield from write_partition(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(
        warc,
        "partial",
        lambda _, *bound_args: lambda batches: fail_first_attempt(*bound_args, batches),
    )
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(i, "http://example.org/", "same" * 30) for i in range(30)],
    )
    write_archives(
        pages_df,
        str(tmp_path),
        F.expr("timestamp_ntz'2026-01-31 23:59:00' + make_dt_interval(0, 0, page_id)"),
    )
    actual = values(
        read_archives(list_archives(spark, str(tmp_path))),
        "page_id",
        "captured_at",
        "refers_to",
    )
    start = datetime(2026, 1, 31, 23, 59)
    assert actual == [
        (i, start + timedelta(minutes=i), 0 if i else None) for i in range(30)
    ]


def test_fetch_payloads_resolves_revisits_without_skew(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        RECORD_LIKE_PAYLOAD,
        random.Random(1).randbytes(1 << 20).hex(),
    ] * 2 + ["same" * 30] * 300
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(i, f"http://example.org/{i}", html) for i, html in enumerate(texts)],
    )
    index_df = staged(
        read_archives(write_archives(pages_df, str(tmp_path), archive_bytes=20_000))
    )
    requested_df = with_conflicting_columns(
        index_df.unionAll(index_df.filter("page_id = 0")), "holder payload"
    )
    with configured(spark, LARGE_DATA_CONFIG):
        fetched = (
            fetch_payloads(requested_df, index_df)
            .select("page_id", "payload", F.spark_partition_id())
            .collect()
        )
    expected = [(i, (texts[i] or "").encode()) for i in (0, *range(len(texts)))]
    assert sorted(row[:2] for row in fetched) == expected
    assert (
        max(Counter(partition_id for _, _, partition_id in fetched).values())
        < len(texts) / 4
    )


def test_fetch_payloads_returns_null_for_missing_response_and_raises_on_stale_entry(
    spark, tmp_path
):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, "http://example.org/", "same" * 30) for page_id in (1, 2)],
    )
    index_df = staged(read_archives(write_archives(pages_df, str(tmp_path))))
    revisit_df = index_df.filter("page_id = 2")
    null_offset_df = index_df.withColumn("offset", F.lit(None).cast("long"))
    assert values(fetch_payloads(null_offset_df, revisit_df), "page_id", "payload") == [
        (1, None),
        (2, None),
    ]
    assert fetch_payloads(index_df.limit(0), index_df).collect() == []
    for column, value in [
        ("payload_digest", F.lit("0" * 64)),
        ("offset", F.col("offset") - 1),
    ]:
        with pytest.raises(PythonException, match="DamagedArchive: .* lies at offset"):
            fetch_payloads(index_df.withColumn(column, value), index_df).collect()


def test_corrupt_archive_raises(spark, tmp_path):
    # These records are deliberately corrupted.
    record = serialise_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": "sha256:" + "0" * 64},
        b"text",
        6,
    )
    for content in (
        record[:-5],
        record + b"junk",
        gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab\r\n\r\n"),
    ):
        with pytest.raises(DamagedArchive):
            list(read_records(io.BytesIO(content)))
    (tmp_path / "one.warc.gz").write_bytes(record)
    with pytest.raises(
        PythonException, match="one.warc.gz: .* does not have its digest"
    ):
        read_archives(list_archives(spark, str(tmp_path))).collect()


def test_url_key_canonicalises_equivalent_urls(spark):
    expected_keys = {
        "https://WWW.Example.org:443/A/?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://jo@example.org./a?a=1&b=2": "org,example)/a?a=1&b=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "http://example.org?": "org,example)/",
        "No Address": "no address",
        None: "",
    }
    assert (
        dict(
            values(
                create_df(spark, "url string", zip(expected_keys)).select(
                    "url", url_key("url")
                )
            )
        )
        == expected_keys
    )


@pytest.mark.parametrize("run_rows", [7, 200_000])
def test_index_matches_global_sort_when_url_spans_multiple_ranges(spark, run_rows):
    rng = random.Random(2)
    timestamps = [
        None,
        datetime(2025, 1, 1),
        datetime(2025, 1, 1, 0, 0, 0, 500),
        datetime(2026, 1, 1),
    ]
    urls = ["hot"] * 20 + [
        "",
        "a",
        "a\0",
        "a b",
        "é",
        "😀",
        "\uffff",
        *(f"page-{i}" for i in range(30)),
    ]
    rows = [
        (
            rng.choice([None, -5, 3, 16]),
            rng.choice(urls),
            rng.choice(timestamps),
            *[None] * 4,
            rng.choice("ab"),
            offset,
        )
        for offset in range(400)
    ]
    rows += rows[:5]
    captures_df = with_conflicting_columns(
        create_df(spark, CAPTURE_SCHEMA, rows), "key range position url_key"
    ).repartition(3)
    index_df = build_capture_index(captures_df, run_rows)

    expected, capture_counts = [], Counter()
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[1].encode(),
            row[2] or datetime.min,
            row[0] or -99,
            *row[7:],
        ),
    )
    for position, row in enumerate(sorted_rows, start=1):
        capture_counts[row[1]] += 1
        expected.append((position, row[1], capture_counts[row[1]], row[-1]))
    assert values(index_df, "position", "url_key", "capture_no", "offset") == expected


def test_empty_table_produces_no_archive_or_index(spark, tmp_path):
    create_df(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path), str(tmp_path / "warc")).collect() == []
    assert not (tmp_path / "warc").exists()


def test_query_matches_definition(spark, sample_dir):
    payloads_df = archived_pages(spark, sample_dir).select(*SUMMARY_COLUMNS)
    assert_matches_definition(payloads_df, "archived_payloads", sample_dir, "pages")
