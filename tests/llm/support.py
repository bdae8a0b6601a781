"""Small synthetic corpora and brute-force reference implementations for operator tests."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forecourt.definitions import load_definitions
from forecourt.llm.workers import arrow_schema
from tests.support.compare import assert_same_rows, values
from tests.support.plans import assert_scalable, physical_plan

DOCS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [1, None, 0, 0],
    [1, float("nan"), 0, 0],
    [float("-inf"), 1, 0, 0],
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "12 345",
    "x",
    "\x00\x1f   ",
    "😀 漢字 é İß",
]


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    pa_schema = arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of documents, using each text's index as its id."""
    return create_df(spark, DOCS_SCHEMA, enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those the operator under test uses internally."""
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in column_names.split())
    )


def generate_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ter an su ve ro di nel"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of `words` with up to `num_edits` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def brute_force_pairs(
    items: dict, is_match: Callable[[Hashable, Hashable], bool]
) -> set[tuple]:
    """Return every pair of keys whose values match, with the larger key first."""
    return {
        (a, b)
        for b, a in combinations(sorted(items), 2)
        if is_match(items[a], items[b])
    }


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    component_by_node = {node: {node} for node in ids}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def assert_matches_definition(
    result_df: DataFrame, query_name: str, data_dir: str, table_name: str
) -> None:
    assert_scalable(result_df)
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(data_dir, f"{table_name}.parquet"))
        ).create_view(table_name)
        expected = connection.sql(load_definitions()[query_name])
        assert result_df.columns == expected.columns
        assert_same_rows(values(result_df), expected.fetchall())


def assert_no_python_udfs(result_df: DataFrame) -> None:
    plan = physical_plan(result_df)
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "InArrow")
    ), plan
