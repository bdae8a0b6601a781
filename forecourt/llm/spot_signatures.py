"""Document fingerprints from spot signatures (Theobald et al., 2008), using only DataFrame functions.

Common words such as articles are frequent in prose but rare in menus or tables. A spot signature is one such anchor
word plus the chain of content words that follows it, and a text's fingerprint is its set of signatures. Sets of very
different sizes cannot be similar, so they are partitioned by size and compared only within the same or an adjacent
partition.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, alias_columns
from forecourt.llm import links
from forecourt.llm.expressions import let
from forecourt.llm.succession import DocumentRing, lead_in_ring
from forecourt.operators.joins import salted_join
from forecourt.sources.folders import staged

# Articles, demonstratives and auxiliary verbs in English, German, French and Spanish.
ANCHORS = (
    *"a an the this that is are was were be been has have had will can".split(),
    *"der die das den dem des ein eine einen ist sind war hat wird".split(),
    *"le la les un une du ce cette est sont".split(),
    *"el los las una del este esta es son".split(),
)
# Prepositions, conjunctions and pronouns in the same languages.
STOP_WORDS = (
    *"of to in on at by for from with as and or it not".split(),
    *"von zu im auf für mit als und oder sich nicht".split(),
    *"de à au dans sur par pour avec et ou que qui pas".split(),
    *"al en con por para y o se su no".split(),
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSignatures:
    """Settings and operations for computing and comparing spot signature fingerprints.

    Attributes:
        anchors: The lowercase words that start a chain.
        stop_words: Additional words that, like the anchors, are skipped within a chain.
        chain: The number of content words per chain. Chains may be truncated at the end of the text.
        distance: The stride of a chain, in content words.
        least_anchors: A content word with fewer than this many anchors within `reach` also starts a chain, so that
            lists, short texts and other languages can still be distinguished.
        reach: An anchor's radius, in content words on either side. An edit does not affect chains that start further
            away, unless they contain an edited word.
        threshold: The minimum Jaccard similarity for two texts to match, strictly between 0 and 1.
    """

    anchors: tuple[str, ...] = ANCHORS
    stop_words: tuple[str, ...] = STOP_WORDS
    chain: int = 2
    distance: int = 1
    least_anchors: int = 2
    threshold: float = 0.5
    reach: int = 6

    def signatures(self, text: ColumnOrName) -> Column:
        """Return the full text's distinct signatures as sorted 64-bit hashes. Empty if it is null or has no words."""
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
        )
        return let(
            words, lambda words: F.sort_array(F.array_distinct(self._chains(words)))
        )

    def partition(self, signatures: ColumnOrName) -> Column:
        """Return a set's size partition. Each spans slightly more than the largest size ratio of two matching sets."""
        return F.floor(
            F.log(F.greatest(F.size(signatures), F.lit(1)))
            / (1e-9 - log(self.threshold))
        )

    def match(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Return whether two sets meet the threshold, skipping the intersection if their sizes rule out a match."""
        min_size = F.least(F.size(left), F.size(right))
        max_size = F.greatest(F.size(left), F.size(right))
        return (min_size >= F.floor(self.threshold * max_size)) & (
            jaccard_similarity(left, right) >= self.threshold
        )

    def compare_edits(self, docs: DocumentRing) -> DataFrame:
        """Compute the similarity of each full ``text`` to its ``edited_text`` and, as a baseline, to the next document.

        A good threshold lies between the two. Returns one row per document in the ring, with the fingerprints of both
        of its texts. Null text is treated as empty, and two texts without words have a similarity of 1.
        """
        signatures_df = (
            docs.with_column("own", self.signatures("text"))
            .with_column("next", lead_in_ring("own"))
            .rows()
        )
        return signatures_df.withColumn(
            "edited", self.signatures("edited_text")
        ).select(
            "doc_id",
            *alias_columns(
                n_chars=F.length("text").cast("long"),
                edited_sha256=F.sha2(F.coalesce("edited_text", F.lit("")), 256),
                fingerprint=fingerprint("own"),
                edited_fingerprint=fingerprint("edited"),
                near_edited=jaccard_similarity("own", "edited"),
                near_next=jaccard_similarity("own", "next"),
                length_partition=self.partition("own"),
                matches_edited=self.match("own", "edited"),
                matches_next=self.match("own", "next"),
            ),
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near-duplicates, returning ``doc_id``, ``n_signatures`` and ``component_id`` for each document.

        ``component_id`` is the smallest id in the document's connected component of matches. There are no false
        negatives. A text without signatures matches nothing here. Rows with a null ``doc_id`` are dropped, and
        duplicate ids are resolved by keeping the maximum signature array. Other columns are ignored.
        """
        signatures_df = docs.select(
            F.col("doc_id").alias("id"), self.signatures("text").alias("set")
        ).dropna(subset="id")
        sets = staged(
            signatures_df.groupBy("id")
            .agg(F.max("set").alias("set"))
            .withColumn("size", F.size("set"))
        )
        members = staged(
            links.with_representatives(sets.filter(F.col("size") > 0), ["set"])
        )
        distinct_sets = members.filter(F.col("id") == F.col("representative"))

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            return (
                links.with_pair_attributes(pairs, distinct_sets, "set")
                .filter(self.match("a_set", "b_set"))
                .select("a", "b")
            )

        postings = staged(self._rarest_signatures(distinct_sets))
        seed_components = links.connected_components(
            verify_pairs(links.hub_pairs(postings))
        )
        index = links.with_components(postings, seed_components)
        probes = index.withColumn(
            "partition", F.explode(F.array("partition", F.col("partition") - 1))
        )
        cross_pairs = verify_pairs(
            links.find_cross_component_pairs(
                probes, index, ["signature", "partition"], self.threshold
            )
        )
        clustered = links.with_components(
            members,
            links.connected_components(seed_components.union(cross_pairs)),
            "representative",
        )
        empty_sets = sets.filter(F.col("size") == 0).select("id", "size", "id")
        return (
            clustered.select("id", "size", "component")
            .union(empty_sets)
            .toDF("doc_id", "n_signatures", "component_id")
        )

    def _chains(self, words: Column) -> Column:
        common_words = sorted({*self.anchors, *self.stop_words})
        positions = F.transform(
            words, lambda word, pos: F.when(word.isin(common_words), pos)
        )
        # The number of content words before a common word is its text position minus its index among the common words.
        spots = F.transform(
            F.array_compact(positions),
            lambda pos, i: F.struct(*alias_columns(word=words[pos], next=pos - i)),
        )

        def hash_chains(content_words: Column, anchor_spots: Column) -> Column:
            def hash_chain(first_word: Column, next_pos: Column) -> Column:
                steps = range(
                    self.distance - 1, self.chain * self.distance, self.distance
                )
                return F.xxhash64(
                    first_word,
                    *(F.get(content_words, next_pos + step) for step in steps),
                )

            def hash_fallback_chains(anchor_index: Column) -> Column:
                """Hash chains starting at content words with too few nearby anchors, up to the end of this anchor's radius."""
                anchor_positions = [
                    F.get(anchor_spots, anchor_index + step)["next"]
                    for step in (-1, 0, self.least_anchors - 1)
                ]
                start = F.coalesce(anchor_positions[0] + self.reach, F.lit(0))
                end = F.least(
                    anchor_positions[1] + self.reach,
                    anchor_positions[2] - self.reach,
                    F.size(content_words),
                )
                starts = F.when(start < end, F.sequence(start, end - 1)).otherwise(
                    F.array()
                )
                return F.transform(
                    starts, lambda pos: hash_chain(content_words[pos], pos + 1)
                )

            anchor_chains = F.transform(
                anchor_spots, lambda spot: hash_chain(spot["word"], spot["next"])
            )
            if not self.least_anchors:
                return anchor_chains
            return F.concat(
                anchor_chains,
                F.flatten(
                    F.transform(
                        F.sequence(F.lit(0), F.size(anchor_spots)), hash_fallback_chains
                    )
                ),
            )

        anchor_spots = F.filter(spots, lambda spot: spot["word"].isin(*self.anchors))
        content_words = F.filter(words, lambda word: ~word.isin(common_words))
        return let(
            content_words,
            lambda content_words: let(
                anchor_spots,
                lambda anchor_spots: hash_chains(content_words, anchor_spots),
            ),
        )

    def _rarest_signatures(self, sets: DataFrame) -> DataFrame:
        """Return prefix-filter postings: each set's rarest signatures, one more than a matching set can be missing.

        Any two matching sets share one of these, so the long posting lists of frequent signatures are rarely read.
        """
        postings = sets.select(
            "id",
            "size",
            *alias_columns(partition=self.partition("set"), signature=F.explode("set")),
        )
        shared_signatures = (
            postings.groupBy("signature").count().filter(F.col("count") > 1)
        )
        postings_with_counts = salted_join(
            postings, shared_signatures, "signature", "inner", spread_by="id"
        )
        return links.select_prefix_postings(postings_with_counts, self.threshold)


def fingerprint(signatures: ColumnOrName) -> Column:
    """Encode a set as a string with 16 hex digits per signature. Identical texts have identical fingerprints."""
    return F.lower(
        F.array_join(
            F.transform(
                signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")
            ),
            "",
        )
    )


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two signature sets, from 0 to 1. Two empty sets are equal and score 1."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.coalesce(
        let(
            intersection_size,
            lambda overlap: F.try_divide(
                overlap, F.size(left) + F.size(right) - overlap
            ),
        ),
        F.lit(1.0),
    )
