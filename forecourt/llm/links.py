"""Candidate pair generation and connected components for the near-duplicate operators, using only DataFrame functions.

A pair or edge is a row of two ids, ``a`` and ``b``. The number of edges in a near-duplicate cluster is quadratic in its
size, but a few are enough to connect it. The operators therefore compare each member with a hub first (`hub_pairs`),
then search exhaustively only between members that are not yet connected (`find_cross_component_pairs`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.operators.joins import salted_join
from forecourt.sources.folders import staged


def with_representatives(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``representative``, the minimum ``id`` with the same non-null key, and ``copies``, that key's row count."""
    groups = df.groupBy(*key_cols).agg(
        F.min("id").alias("representative"), F.count("*").alias("copies")
    )
    return salted_join(df, groups, key_cols, "inner", spread_by="id")


def hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each ``id`` with at most two hubs: those that occur most often across its ``signature`` posting lists.

    Each posting list has two independently chosen hubs, so one poor choice does not leave a whole cluster disconnected.
    """
    hubs = F.array(F.min("id"), F.min_by("id", F.xxhash64("id")))
    list_stats = postings.groupBy("signature").agg(
        hubs.alias("leaders"), F.count("*").alias("length")
    )
    hub_counts = (
        salted_join(
            postings,
            list_stats.filter(F.col("length") > 1),
            "signature",
            "inner",
            spread_by="id",
        )
        .select("id", F.posexplode("leaders").alias("choice", "hub"))
        .filter(F.col("id") != F.col("hub"))
        .groupBy("id", "choice", "hub")
        .count()
    )
    top_hubs = hub_counts.groupBy(F.col("id").alias("a"), "choice").agg(
        F.max(F.struct("count", "hub"))["hub"].alias("b")
    )
    return _normalise_edges(top_hubs)


def select_prefix_postings(postings: DataFrame, threshold: float) -> DataFrame:
    """Apply prefix filtering to postings that have a ``count`` for their ``signature``.

    With signatures ordered from rare to frequent, two sets can share only their first common signature and later ones.
    This overlap bound is added as ``shareable``. Signatures missing from the postings are treated as the rarest.
    """
    max_overlap = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("count"), "signature")
    )
    ranked = postings.withColumn("shareable", max_overlap).drop("count")
    return ranked.filter(F.col("shareable") >= threshold * F.col("size") - 1e-6)


def find_cross_component_pairs(
    probes: DataFrame, index: DataFrame, key_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Return the distinct probe-posting pairs that share a join key but belong to different components.

    Both sides have ``id``, ``component``, ``size`` and ``shareable``, an upper bound on the overlap with a set matched
    on that key. In each pair the probe is the larger set, and both bounds allow a similarity of `threshold`.
    Probes are joined to components before members, so pairs within a component are never enumerated.
    """

    def can_reach_threshold() -> Column:
        return (
            F.least("shareable", "b_shareable") * (1 + threshold)
            >= threshold * (size + other_size) - 1e-6
        )

    size, other_size = F.col("size"), F.col("b_size")
    members = index.select(
        *key_cols,
        *alias_columns(
            other="component", b="id", b_size="size", b_shareable="shareable"
        ),
    )
    bounds = members.groupBy(*key_cols, "other").agg(
        *alias_columns(b_size=F.min("b_size"), b_shareable=F.max("b_shareable"))
    )
    joined = salted_join(probes, bounds, key_cols, "inner", spread_by="id")
    candidates = joined.filter(
        (F.col("component") != F.col("other")) & can_reach_threshold()
    ).drop("b_size", "b_shareable")
    pairs = salted_join(
        candidates, members, [*key_cols, "other"], "inner", spread_by="id"
    )
    is_smaller = (other_size < size) | (
        (other_size == size) & (F.col("b") < F.col("id"))
    )
    return _normalise_edges(
        pairs.filter(is_smaller & can_reach_threshold()).withColumnRenamed("id", "a")
    )


def with_pair_attributes(pairs: DataFrame, items: DataFrame, column: str) -> DataFrame:
    """Add ``a_<column>`` and ``b_<column>`` by joining each side of the pair to `items` on its id."""
    for side, other_side in ("ab", "ba"):
        attributes = items.select(
            F.col("id").alias(side), F.col(column).alias(f"{side}_{column}")
        )
        pairs = salted_join(pairs, attributes, side, "inner", spread_by=other_side)
    return pairs


def connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from each id, ``a``, to the minimum id in its component, ``b``. The minimum id has no row.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star forest. The iteration
    count is logarithmic in the largest component's size. Each iteration is staged, so a lost executor costs at most one.
    """
    edges = staged(_normalise_edges(edges))
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges


def with_components(
    df: DataFrame, star_edges: DataFrame, id_col: str = "id"
) -> DataFrame:
    """Add the ``component`` of the id in `id_col`, given the result of `connected_components`."""
    components = star_edges.select(
        F.col("a").alias(id_col), F.col("b").alias("component")
    )
    return salted_join(df, components, id_col, spread_by="id").withColumn(
        "component", F.coalesce("component", id_col)
    )


def with_link_counts(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``n_links`` to each ``id``: the count of its duplicates plus all copies of its ``representative``'s neighbours."""
    copy_counts = members.groupBy("representative").count()
    symmetric_edges = (
        edges.select("a", "b")
        .union(edges.select("b", "a"))
        .toDF("own", "representative")
    )
    neighbours = salted_join(
        symmetric_edges, copy_counts, "representative", "inner", spread_by="own"
    ).select("own", "count")
    partial_counts = copy_counts.withColumn("count", F.col("count") - 1).union(
        neighbours
    )
    link_counts = partial_counts.groupBy("representative").agg(
        F.sum("count").alias("n_links")
    )
    return salted_join(members, link_counts, "representative", "inner", spread_by="id")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _with_min_neighbour(edges: DataFrame, node_col: str, other_col: str) -> DataFrame:
    min_neighbours = (
        edges.groupBy("a")
        .agg(F.min("b").alias("lowest"))
        .withColumnRenamed("a", node_col)
    )
    return salted_join(edges, min_neighbours, node_col, spread_by=other_col)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    return _with_min_neighbour(edges, "b", "a").select(
        "a", F.coalesce("lowest", "b").alias("b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour, replacing the original edges."""
    source = F.when(F.col("b") == F.col("lowest"), F.col("a")).otherwise(F.col("b"))
    return (
        _with_min_neighbour(edges, "a", "b")
        .select(source.alias("a"), F.col("lowest").alias("b"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has no other edge."""
    endpoints = edges.select(F.posexplode(F.array("a", "b")).alias("end", "id"))
    violations = endpoints.groupBy("id").agg(
        ((F.min("end") == 0) & (F.count("*") > 1)).alias("crowded")
    )
    return not violations.agg(F.bool_or("crowded")).first()[0]
