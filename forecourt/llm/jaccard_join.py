"""An exact Jaccard self-join of word shingles by universe partitioning (Deng et al., 2015).

Sets are split into segments as described in `forecourt.llm.segments`. Probing the index with a segment proves at least
one difference from every set that is not returned; also probing its one-deletion neighbourhood proves two. A set that
may differ from its matches in H shingles therefore needs H + 1 probe steps to find them all, and uses the segments with
the shortest posting lists. Candidates are verified against the actual words.

Most documents have H + 1 unique segments, which is a zero-cost allocation. A prefilter detects them from whole segments
alone, so neighbourhoods are built only for the rest. For those, counting unique shingles gives an upper bound on the
overlap with any other set, which keeps heavily edited copies from becoming candidate pairs.

At the edge of a large near-duplicate cluster, even a set's shortest posting lists contain a fraction of the cluster.
Such a set falls back to prefix filtering on its rarest shingles, which is also exact and avoids pairing it with the
whole cluster.
"""

from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import is_true, alias_columns
from forecourt.llm import links
from forecourt.llm.segments import Shingling
from forecourt.llm.shuffles import releasing_shuffles, get_shuffle_partitions
from forecourt.llm.words import counts_to_offsets, offsets_to_run_ids
from forecourt.llm.workers import ColumnBatch, map_slices
from forecourt.operators.joins import broadcast_if_small
from forecourt.operators.reuse import materialize_if_nonempty
from forecourt.sources.folders import staged

_HUB_SEGMENTS = 16
_LONGEST_LIST = 16
_PLACEMENT_KEYS = ["id", "guest"]
_POSTINGS_SCHEMA = """id long, component long, size long, shareable long,
    guest boolean, spare long, segment long, steps long, is_variant boolean, signature long"""
# Hashes used only for counting are truncated to 48 bits to reduce shuffle size. Collisions only cause false positives.
_UNUSED_BITS = 16


class _Corpus(NamedTuple):
    """The output of the prefilter.

    Attributes:
        documents: All documents, with their ``size`` and ``representative``.
        texts: The representatives that may have a match, with their ``text`` and ``shareable`` shingle count.
    """

    documents: DataFrame
    texts: DataFrame


def cluster_similar_documents(
    docs: DataFrame, shingling: Shingling = Shingling()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Clusters are exact connected components, but pairs that are already connected are not compared, so a large cluster
    of near-duplicates costs about the same as an equal number of other documents. A null or wordless text has no
    shingles and matches nothing. Rows with a null ``doc_id`` are dropped; for duplicate ids, the text with the greatest
    SHA-256 is used. Other columns are ignored.
    """
    with releasing_shuffles(docs.sparkSession):
        documents, texts = _prefilter_corpus(docs, shingling)
        hub_postings = map_slices(
            texts, partial(_hub_postings, shingling), "id long, signature long"
        )
        seed_components = links.connected_components(
            _verified(links.hub_pairs(staged(hub_postings)), texts, shingling)
        )
        remaining_pairs = _verified(
            _generate_candidate_pairs(
                links.with_components(texts, seed_components), shingling
            ),
            texts,
            shingling,
        )
        components = links.connected_components(
            seed_components.union(remaining_pairs.select("a", "b"))
        )
    return links.with_components(documents, components, "representative").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, shingling: Shingling = Shingling()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts (``a, b, similarity``) and each ``doc_id``'s ``representative``.

    Identical texts are represented by their smallest id. Nulls and duplicate ids are handled as in
    `cluster_similar_documents`.
    """
    with releasing_shuffles(docs.sparkSession):
        documents, texts = _prefilter_corpus(docs, shingling)
        pairs = _verified(
            _generate_candidate_pairs(
                texts.withColumn("component", F.col("id")), shingling
            ),
            texts,
            shingling,
        )
    return pairs, documents.select(F.col("id").alias("doc_id"), "representative")


def cluster_with_link_counts(
    docs: DataFrame, shingling: Shingling = Shingling()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_links`` (its number of direct matches) and ``component_id``.

    Exact duplicates are counted without being paired, but every pair of similar distinct texts is verified, so the cost
    is quadratic in the size of a near-duplicate cluster. Nulls and duplicate ids are handled as in
    `cluster_similar_documents`.
    """
    pairs, membership = find_similar_pairs(docs, shingling)
    pairs = staged(pairs.select("a", "b"))
    members = membership.withColumnRenamed("doc_id", "id")
    link_counts = links.with_link_counts(members, pairs)
    clustered = links.with_components(
        link_counts, links.connected_components(pairs), "representative"
    )
    return clustered.select(
        F.col("id").alias("doc_id"), "n_links", F.col("component").alias("component_id")
    )


def without_near_duplicates(
    docs: DataFrame, shingling: Shingling = Shingling()
) -> DataFrame:
    """Keep one full row for the smallest ``doc_id`` in each cluster, plus all rows with a null id.

    For duplicate ids, the row kept has the text that `cluster_similar_documents` compared.
    """
    duplicate_ids = (
        cluster_similar_documents(docs, shingling)
        .filter(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
    )
    rows = _deduplicate_by_id(docs)
    return rows.join(
        broadcast_if_small(staged(duplicate_ids)), "doc_id", "left_anti"
    ).select(rows["*"])


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null id. Duplicates are found from the id alone, so only their texts are shuffled."""
    id_counts = docs.dropna(subset="doc_id").groupBy("doc_id").count()
    duplicate_ids = materialize_if_nonempty(
        id_counts.filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids is None:
        return docs
    rows = docs.select(
        "doc_id", *alias_columns(digest=F.sha2("text", 256), row=F.struct("*"))
    )
    unique_rows, duplicate_rows = (
        rows.join(broadcast_if_small(duplicate_ids), "doc_id", how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        F.max_by("row", F.struct("digest", F.md5(F.to_json("row")))).alias("row")
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _prefilter_corpus(docs: DataFrame, shingling: Shingling) -> _Corpus:
    """Compute set sizes for all documents and prune those with too many unique segments to have a match."""
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text").dropna(
        subset="id"
    )
    hashed = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    schema = (
        "id long, digest binary, size long, home_distance long, guest_distance long"
    )
    stats = map_slices(hashed, partial(_compute_set_stats, shingling), schema)
    stats_by_id = stats.groupBy("id").agg(
        *alias_columns(of=F.max(F.struct(*stats.columns[1:])), rows=F.count("*"))
    )

    postings = map_slices(
        rows,
        partial(_prefilter_postings, shingling),
        "id long, guest boolean, signature long",
    )
    count_exprs = alias_columns(
        at_home=F.count_if(~F.col("guest")), as_guest=F.count_if("guest")
    )
    singleton_counts = (
        _filter_singleton_postings(postings).groupBy("id").agg(*count_exprs)
    )
    is_isolated = (F.col("at_home") > F.col("of.home_distance")) & (
        F.col("as_guest") > F.col("of.guest_distance")
    )
    is_candidate = (F.col("of.size") > 0) & ~is_true(is_isolated & (F.col("rows") == 1))
    flagged = stats_by_id.join(singleton_counts, "id", "left").withColumn(
        "open", is_candidate
    )
    screened = staged(flagged.select("id", "of.digest", "of.size", "open"))

    candidates = staged(links.with_representatives(screened.filter("open"), ["digest"]))
    representatives = candidates.filter(F.col("id") == F.col("representative")).select(
        "id", "digest", "size"
    )
    texts = hashed.join(broadcast_if_small(representatives), ["id", "digest"]).drop(
        "digest"
    )
    pruned = screened.filter(~F.col("open")).select(
        "id", "size", F.col("id").alias("representative")
    )
    distinct_texts = staged(
        texts.repartition(get_shuffle_partitions(docs), "id").distinct()
    )
    return _Corpus(
        pruned.union(candidates.select(*pruned.columns)),
        _filter_by_shared_shingles(distinct_texts, shingling),
    )


def _filter_by_shared_shingles(texts: DataFrame, shingling: Shingling) -> DataFrame:
    """Keep texts with enough ``shareable`` shingles (those that also occur in another text) to reach the threshold."""
    postings = _shingle_postings(texts.select("id", "text"), shingling).drop("size")
    singleton_counts = (
        _filter_singleton_postings(
            postings.withColumn("signature", F.shiftleft("signature", _UNUSED_BITS))
        )
        .groupBy("id")
        .count()
    )
    with_shareable = texts.join(singleton_counts, "id", "left").withColumn(
        "shareable", F.col("size") - F.zeroifnull("count")
    )
    numerator, denominator = shingling.threshold.as_integer_ratio()
    return staged(
        with_shareable.filter(
            F.col("shareable") * denominator >= F.col("size") * numerator
        ).select("id", "text", "shareable")
    )


def _filter_singleton_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose ``signature`` occurs exactly once. Uses an aggregation, so hot keys cause no skew."""
    min_exprs = [F.min(name).alias(name) for name in postings.drop("signature").columns]
    return (
        postings.groupBy("signature")
        .agg(*min_exprs, F.count("*").alias("length"))
        .filter(F.col("length") == 1)
    )


def _compute_set_stats(shingling: Shingling, batch: pa.RecordBatch) -> ColumnBatch:
    sizes = np.diff(shingling.hashed_sets(batch["text"])[1])
    return {
        "id": batch["id"],
        "digest": batch["digest"],
        "size": sizes,
        "home_distance": shingling.distance_to_any(sizes),
        "guest_distance": np.where(
            shingling.visits_band_below(sizes), shingling.distance_to_smaller(sizes), -1
        ),
    }


def _prefilter_postings(shingling: Shingling, batch: pa.RecordBatch) -> ColumnBatch:
    """Emit postings for each set's first H + k non-empty segments, where k is constant within a band.

    The first k segments that two matching sets share fall within both prefixes, so neither prefix has more than H
    unique segments.
    """
    segmented = shingling.segments(batch["text"])
    distances = np.where(
        segmented.guests,
        shingling.distance_to_smaller(segmented.sizes),
        shingling.distance_to_any(segmented.sizes),
    )
    placements, signatures = segmented.leading(
        distances + 2 + (1 << segmented.bands) // 16
    )
    ids = batch["id"].take(segmented.rows[placements])
    return {
        "id": ids,
        "guest": segmented.guests[placements],
        "signature": signatures << _UNUSED_BITS,
    }


def _hub_postings(shingling: Shingling, batch: pa.RecordBatch) -> ColumnBatch:
    segmented = shingling.segments(batch["text"])
    placements, signatures = segmented.leading(_HUB_SEGMENTS)
    return {"id": batch["id"].take(segmented.rows[placements]), "signature": signatures}


def _shingle_postings(texts: DataFrame, shingling: Shingling) -> DataFrame:
    """Return one row per shingle of each text, with its ``signature``, the set ``size`` and the integer columns."""
    passthrough_cols = texts.drop("text").columns

    def build_postings(batch: pa.RecordBatch) -> ColumnBatch:
        shingles, offsets = shingling.hashed_sets(batch["text"])
        rows = offsets_to_run_ids(offsets)
        shingle_cols = {
            "size": np.diff(offsets)[rows],
            "signature": shingles.view(np.int64),
        }
        return {
            name: batch[name].take(rows) for name in passthrough_cols
        } | shingle_cols

    return map_slices(
        texts,
        build_postings,
        ", ".join(f"{name} long" for name in (*passthrough_cols, "size", "signature")),
    )


def _segment_postings(shingling: Shingling, batch: pa.RecordBatch) -> ColumnBatch:
    """Emit postings for every segment and its one-deletion variants, skipping empty ones, which match too many sets.

    A segment therefore provides two probe ``steps``, or one if it has a single shingle. ``spare`` is the number of
    steps a set can skip and still find all smaller matches.
    """
    segmented = shingling.segments(batch["text"])
    steps = np.minimum(segmented.lengths(), 2)
    nonempty_segments = np.flatnonzero(steps)
    is_deletable = steps[segmented.holders] == 2
    segments = np.concatenate([nonempty_segments, segmented.holders[is_deletable]])
    placements = offsets_to_run_ids(segmented.offsets)[segments]
    spare_steps = np.diff(counts_to_offsets(steps)[segmented.offsets]) - (
        shingling.distance_to_smaller(segmented.sizes) + 1
    )
    return {
        **{
            name: batch[name].take(segmented.rows[placements])
            for name in ("id", "component", "shareable")
        },
        "size": segmented.sizes[placements],
        "guest": segmented.guests[placements],
        "spare": spare_steps[placements],
        "segment": segments - segmented.offsets[placements],
        "steps": steps[segments],
        "is_variant": np.arange(len(segments)) >= len(nonempty_segments),
        "signature": np.concatenate(
            [
                segmented.signatures[nonempty_segments],
                segmented.one_deletion_signatures()[is_deletable],
            ]
        ),
    }


def _generate_candidate_pairs(texts: DataFrame, shingling: Shingling) -> DataFrame:
    """Return all cross-component pairs that the filters cannot prune."""
    texts = staged(texts.repartition(get_shuffle_partitions(texts), "id"))
    postings = _filter_candidate_postings(
        map_slices(texts, partial(_segment_postings, shingling), _POSTINGS_SCHEMA)
    )
    costly_steps = F.sum(
        F.when(F.col("is_variant"), 1).otherwise(F.col("steps"))
    ).alias("costly")
    sets_to_probe = staged(
        postings.groupBy(*_PLACEMENT_KEYS, "spare")
        .agg(costly_steps)
        .filter(F.col("costly") > F.col("spare"))
    )
    probes = staged(
        _select_cheapest_probes(
            postings.join(
                broadcast_if_small(sets_to_probe), _PLACEMENT_KEYS, "left_semi"
            )
        )
    )

    is_cheap = F.col("cost") <= _LONGEST_LIST
    join_keys = ["signature", "among_variants"]
    index = postings.filter(~F.col("guest")).withColumnRenamed(
        "is_variant", "among_variants"
    )
    index_hits = index.join(
        broadcast_if_small(probes.filter(is_cheap).select(*join_keys)),
        join_keys,
        "left_semi",
    )
    pairs = links.find_cross_component_pairs(
        probes.filter(is_cheap), index_hits, join_keys, float(shingling.threshold)
    )

    ids_with_too_few_steps = sets_to_probe.filter(F.col("spare") < 0).select("id")
    fallback_ids = materialize_if_nonempty(
        probes.filter(~is_cheap).select("id").union(ids_with_too_few_steps).distinct()
    )
    return (
        pairs
        if fallback_ids is None
        else pairs.union(
            _prefix_filter_candidates(fallback_ids, texts, shingling)
        ).distinct()
    )


def _filter_candidate_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose list can yield a candidate, adding the list's indexed ``wholes`` and ``variants`` counts.

    A list with a single component, or with only variants, yields none. Postings of sets whose shingles fall into too
    few segments are also kept.
    """
    is_indexed = ~F.col("guest")
    is_variant = F.col("is_variant")
    list_stats = postings.groupBy("signature").agg(
        F.count_if(is_indexed & ~is_variant).alias("wholes"),
        F.count_if(is_indexed & is_variant).alias("variants"),
        ((F.min("component") < F.max("component")) & F.bool_or(~is_variant)).alias(
            "is_mixed"
        ),
    )
    candidate_lists = staged(list_stats.filter("is_mixed").drop("is_mixed"))
    with_counts = postings.join(
        broadcast_if_small(candidate_lists), "signature", "left"
    )
    return staged(with_counts.filter(F.isnotnull("wholes") | (F.col("spare") < 0)))


def _select_cheapest_probes(postings: DataFrame) -> DataFrame:
    """Return the probes left after each set skips its most expensive steps, where ``cost`` is posting list length.

    Step one probes a segment against whole segments. Step two probes it against variants, and its variants against
    whole segments. Step two depends on step one, so it is never ranked as the cheaper of the two.
    """
    is_whole = ~F.col("is_variant")
    postings = postings.repartition(*_PLACEMENT_KEYS)
    first_cost = F.sum(F.when(is_whole, F.col("wholes")).otherwise(0))
    second_cost = F.sum(F.when(is_whole, F.col("variants")).otherwise(F.col("wholes")))
    cost_desc_window = Window.partitionBy(*_PLACEMENT_KEYS).orderBy(
        F.desc("cost"), F.desc("step"), "segment"
    )
    selected_steps = (
        postings.groupBy(*_PLACEMENT_KEYS, "spare", "segment", "steps")
        .agg(F.array(first_cost, F.greatest(first_cost, second_cost)).alias("costs"))
        .select("*", F.posexplode("costs").alias("step", "cost"))
        .filter(F.col("step") < F.col("steps"))
        .withColumn("place", F.row_number().over(cost_desc_window))
        .filter((F.col("place") > F.col("spare")) & (F.col("cost") > 0))
        .select(*_PLACEMENT_KEYS, "segment", "step", "cost")
    )
    probes = postings.join(selected_steps, [*_PLACEMENT_KEYS, "segment"]).filter(
        is_whole | (F.col("step") == 1)
    )
    among_variants = (is_whole & (F.col("step") == 1)).alias("among_variants")
    return probes.select(
        "id", "component", "size", "shareable", "cost", "signature", among_variants
    )


def _prefix_filter_candidates(
    crowded: DataFrame, texts: DataFrame, shingling: Shingling
) -> DataFrame:
    """Pair the `crowded` ids with candidates from all texts, prefix filtering on the shingles rarest in those ids."""

    def filter_to_crowded(df: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(crowded), "id", "left_semi")

    texts = texts.select("id", "component", "text")
    threshold = float(shingling.threshold)
    shingle_counts = staged(
        _shingle_postings(filter_to_crowded(texts), shingling)
        .groupBy("signature")
        .count()
    )
    postings = _shingle_postings(texts, shingling).join(
        broadcast_if_small(shingle_counts), "signature"
    )
    index = staged(links.select_prefix_postings(postings, threshold))
    return links.find_cross_component_pairs(
        filter_to_crowded(index), index, ["signature"], threshold
    )


def _verified(pairs: DataFrame, texts: DataFrame, shingling: Shingling) -> DataFrame:
    """Keep pairs whose Jaccard similarity reaches the threshold, computed from the actual words rather than hashes."""

    def verify(batch: pa.RecordBatch) -> ColumnBatch:
        exact_set = lru_cache(maxsize=64)(shingling.exact_set)
        counts = []
        for text_pair in zip(
            *(
                batch[side].cast(pa.binary()).to_pylist()
                for side in ("a_text", "b_text")
            )
        ):
            set_a, set_b = map(exact_set, text_pair)
            counts.append((len(set_a & set_b), len(set_a) + len(set_b)))
        overlap, total_size = np.array(counts).T
        numerator, denominator = shingling.threshold.as_integer_ratio()
        is_similar = overlap * denominator >= (total_size - overlap) * numerator
        similarity = overlap / (total_size - overlap)
        return {
            "a": batch["a"].filter(is_similar),
            "b": batch["b"].filter(is_similar),
            "similarity": similarity[is_similar],
        }

    with_texts = links.with_pair_attributes(pairs, texts, "text")
    return map_slices(
        with_texts, verify, "a long, b long, similarity double", sized_by="a_text"
    )
