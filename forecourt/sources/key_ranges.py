"""SQL predicates that split a database table into equal-sized partitions by key quantiles.

Equal-width ranges leave most connections idle when IDs have gaps, and do not work for string keys. The split points
here are actual keys, which the database finds in a single pass in key order. Predicates compare the full composite key,
so even the lines of one large document are spread across partitions, and strings use the database's own collation.
"""

from collections.abc import Callable, Sequence

# Key values as SQL literals, with None for null. Nulls sort last.
SplitPoint = Sequence[str | None]


def compute_split_points(
    key: Sequence[str],
    row_count: int,
    num_partitions: int,
    fetch_key: Callable[[str, int], SplitPoint | None],
) -> list[SplitPoint]:
    """Return the inclusive upper bound of every partition except the last, in ascending order.

    `fetch_key(predicate, offset)` returns the key at that offset among the matching rows, or None if there is none.
    """
    split_points: list[SplitPoint] = []
    rows_per_partition = -(-row_count // num_partitions)
    while (len(split_points) + 1) * rows_per_partition < row_count:
        split_point = fetch_key(
            (
                _key_comparison_sql(key, split_points[-1], ">")
                if split_points
                else "1 = 1"
            ),
            rows_per_partition - 1,
        )
        if split_point is None:
            break
        split_points.append(split_point)
    return split_points


def build_partition_predicates(
    key: Sequence[str], split_points: Sequence[SplitPoint]
) -> list[str]:
    """Build one predicate per partition. Every possible key matches exactly one, including keys inserted later."""
    lower_bounds = [
        "1 = 1",
        *(_key_comparison_sql(key, point, ">") for point in split_points),
    ]
    upper_bounds = [
        *(
            f"{_key_comparison_sql(key, point, '<')} OR {_key_equality_sql(key, point)}"
            for point in split_points
        ),
        "1 = 1",
    ]
    return [
        f"({lower}) AND ({upper})" for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def _key_comparison_sql(
    key: Sequence[str], split_point: SplitPoint, operator: str
) -> str:
    """Build a predicate for keys that sort before (``<``) or after (``>``) the split point."""

    def compare_column(column: str, value: str | None) -> str:
        if value is None:
            return f"{column} IS NOT NULL" if operator == "<" else "1 = 0"
        return (
            f"{column} < {value}"
            if operator == "<"
            else f"({column} > {value} OR {column} IS NULL)"
        )

    clauses = (
        f"{_key_equality_sql(key[:i], split_point)} AND {compare_column(*pair)}"
        for i, pair in enumerate(zip(key, split_point))
    )
    return " OR ".join(clauses)


def _key_equality_sql(key: Sequence[str], split_point: SplitPoint) -> str:
    clauses = (
        f"{column} IS NULL" if value is None else f"{column} = {value}"
        for column, value in zip(key, split_point)
    )
    return " AND ".join(clauses) or "1 = 1"
