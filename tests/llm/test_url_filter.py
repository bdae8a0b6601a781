"""Tests for URL filtering against a brute-force reference that checks every rule on every URL."""

import random

import pytest

from forecourt.llm.queries import url_verdicts
from forecourt.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tests.llm.support import (
    assert_matches_definition,
    assert_no_python_udfs,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import values

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_applies_rules_to_examples_and_edge_cases(spark):
    rules = [
        ("Example.org", "/a", BLOCK),
        ("example.org", "/a/b/", ALLOW),
        ("test", None, BLOCK),
    ]
    rules += [("tie.example", "/", ALLOW), ("tie.example", "/", BLOCK)]
    rules += [(None, "/", BLOCK), ("", "", BLOCK), ("org", "/", None)]
    cases = {
        "https://WWW.Example.ORG/about?x=/a/b/": (
            "www.example.org",
            "/about",
            "example.org/a",
            BLOCK,
        ),
        "https://example.org/a/b/c#top": (
            "example.org",
            "/a/b/c",
            "example.org/a/b/",
            ALLOW,
        ),
        "https://example.org/A": ("example.org", "/A", None, ALLOW),
        "https://notexample.org/a": ("notexample.org", "/a", None, ALLOW),
        "https://example.org?next=http://x.test/a": ("example.org", "", None, ALLOW),
        "ftp://É.test": ("É.test", "", "test", BLOCK),
        "http://tie.example/": ("tie.example", "/", "tie.example/", BLOCK),
        f"http://{'a.' * 9_000}test{'/a' * 50_000}": (
            "a." * 9_000 + "test",
            "/a" * 50_000,
            "test",
            BLOCK,
        ),
        "example.org/a": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    page_ids = [None, *range(1, len(cases))]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [*zip(page_ids, cases)] * 2),
        "host path rule verdict digest prefix cut",
    )
    verdicts_df = apply_url_rules(
        pages_df,
        with_conflicting_columns(
            create_df(spark, RULES_SCHEMA, rules), "page_id url prefix"
        ),
    )
    assert_no_python_udfs(verdicts_df)
    assert values(verdicts_df) == [
        (page_id, *expected) for page_id, expected in zip(page_ids, cases.values())
    ]


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_longest_matching_rule_wins_despite_hash_prefix_collisions(spark, prefix_bytes):
    rng = random.Random(10)

    def random_address(max_length: int) -> tuple[str, str]:
        labels, path = (
            rng.choices(letters, k=rng.randint(1, max_length))
            for letters in ("abc", "xy/")
        )
        return ".".join(labels), "/" + "".join(path)

    rules = [(*random_address(4), rng.choice([ALLOW, BLOCK])) for _ in range(300)]
    addresses = [random_address(6) for _ in range(500)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in host_rules
            if path.startswith(p)
        ]
        *_, verdict, rule = max(matches, default=(BLOCK, None))
        expected.append((page_id, host, path, rule, verdict))

    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(addresses)
        ],
    )
    assert (
        values(
            apply_url_rules(
                pages_df, create_df(spark, RULES_SCHEMA, rules), BLOCK, prefix_bytes
            )
        )
        == expected
    )


def test_empty_tables(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [(1, "http://a.test/")])
    rules_df = create_df(spark, RULES_SCHEMA, [("test", "/", BLOCK)])
    assert values(apply_url_rules(pages_df, rules_df.limit(0))) == [
        (1, "a.test", "/", None, ALLOW)
    ]
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0


def test_query_matches_definition(spark, sample_dir):
    assert_matches_definition(
        url_verdicts(spark, sample_dir), "url_verdicts", sample_dir, "pages"
    )
