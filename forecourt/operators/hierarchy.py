"""Resolve parent-child hierarchies to their root nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.functions.numbers import zero_if_null
from forecourt.operators.joins import salted_join
from forecourt.sources.folders import staged


def resolve_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the ``root`` ancestor and ``depth`` of each node. Nodes must be unique.

    A node whose parent is null or unknown is a root. Nodes in a cycle, or leading into one, get nulls.

    Uses pointer jumping: each iteration advances a node's pointer to its target's target, doubling the distance
    covered, so a chain of n nodes takes log2(n) joins. If an iteration resolves no new nodes, only cycles remain:
    any unresolved chain with a root would have had a node pointing to a resolved one.
    """
    parent_lookup = nodes.select(
        F.col(node_col).alias(parent_col), F.col(node_col).alias("target")
    )
    edges = salted_join(
        nodes.select(node_col, parent_col),
        parent_lookup,
        parent_col,
        spread_by=node_col,
    )
    pointers = staged(
        edges.select(
            node_col,
            *alias_columns(
                target=F.coalesce("target", node_col),
                depth=F.isnotnull("target").cast("bigint"),
                settled=F.isnull("target"),
            ),
        )
    )
    previous_count = None
    while (unresolved_count := pointers.filter(~F.col("settled")).count()) not in (
        0,
        previous_count,
    ):
        pointers = staged(_jump_pointers(pointers, node_col))
        previous_count = unresolved_count
    is_resolved = F.col("settled")
    return pointers.select(
        node_col,
        *alias_columns(
            root=F.when(is_resolved, F.col("target")),
            depth=F.when(is_resolved, F.col("depth")),
        ),
    )


def _jump_pointers(pointers: DataFrame, node_col: str) -> DataFrame:
    next_hops = pointers.select(
        *alias_columns(via=node_col, onward=F.struct("target", "depth", "settled"))
    )
    keyed_pointers = pointers.withColumn(
        "via", F.when(~F.col("settled"), F.col("target"))
    )
    return salted_join(keyed_pointers, next_hops, "via", spread_by=node_col).select(
        node_col,
        *alias_columns(
            target=F.coalesce("onward.target", "target"),
            depth=F.col("depth") + zero_if_null("onward.depth"),
            settled=F.coalesce("onward.settled", "settled"),
        ),
    )
