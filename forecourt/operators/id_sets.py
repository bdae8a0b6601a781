"""Filter a large table by a set of ids at scan time, before any shuffle.

A semi join would shuffle the whole table once the id set is too large to broadcast. This module builds a filter
instead: range predicates that let the scan skip row groups, followed by a Bloom filter of bounded size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import any_of, is_in_values, is_true, alias_columns
from forecourt.operators.spans import MAX_SPANS, merged
from forecourt.operators.tally import ObservedMetrics
from forecourt.sources.folders import staged
from forecourt.sources.layout import RANGE_BITS, id_range

MOST_LISTED = 1000
# Caps the filter at 32 MB. The false positive rate is 1 in 20,000 at one id per word, and 1 in 250 at four.
MAX_BITMAP_WORDS = 1 << 22

_BITS_PER_ID = 6


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. All bits of an id share one 64-bit word, so a probe is one read in generated code.

    Attributes:
        bitmap: A single-row DataFrame holding the array of words.
        words: The length of that array.
    """

    bitmap: DataFrame
    words: int

    @classmethod
    def of(cls, ids: DataFrame, words: int) -> Self:
        """Build a filter from the ``id`` column. Partial aggregation limits each task's output to `words` rows."""
        id_masks = ids.select(
            *alias_columns(word=_word_index("id", words), bits=_bit_mask("id"))
        )
        zero_words = ids.sparkSession.range(0, words, 1, 1).select(
            *alias_columns(word="id", bits=F.lit(0))
        )
        word_masks = (
            id_masks.union(zero_words)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        word_array = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        return cls(staged(word_masks.agg(word_array.alias("bitmap"))), words)

    def may_hold(self, column: str) -> Column:
        word = F.get(self.bitmap.scalar(), _word_index(column, self.words))
        return _bit_mask(column).bitwiseAND(F.bitwise_not(word)).eqNullSafe(0)


@dataclass(frozen=True)
class IdSet:
    """A set of ids that may give false positives within its id ranges. They are the same for every table.

    A job that filters all its inputs and outputs with `may_hold` therefore processes complete groups of rows, at the
    cost of a few extra groups.

    Attributes:
        ranges: The id ranges containing the ids, for tables partitioned by id range.
        listed: The exact ids, if the set is small.
        bloom: A Bloom filter of the ids, if the set is large.
    """

    ranges: Sequence[int] = ()
    listed: Sequence[int] = ()
    bloom: BloomFilter | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, column: str, most_words: int = MAX_BITMAP_WORDS
    ) -> Self:
        """Eagerly build the set from the non-null values of an integer column."""
        metrics = ObservedMetrics(
            size=F.count("*"), ranges=F.collect_set(id_range("id"))
        )
        ids = staged(
            metrics.on(
                rows.select(F.col(column).cast("bigint").alias("id"))
                .dropna()
                .distinct()
            )
        )
        size = metrics.get("size", 0)
        ranges = sorted(metrics.get("ranges", ()))
        if size > MOST_LISTED:
            return cls(ranges, bloom=BloomFilter.of(ids, min(size, most_words)))
        return cls(ranges, sorted(row.id for row in ids.collect()) if size else ())

    def __bool__(self) -> bool:
        return bool(self.ranges)

    def may_hold(self, column: str) -> Column:
        if not self.bloom:
            return F.expr(
                f"`{column}` IN ({', '.join(f'{id_}L' for id_ in self.listed)})"
                if self.listed
                else "false"
            )
        spans = merged(zip(self.ranges, self.ranges), MAX_SPANS)
        in_spans = any_of(
            F.col(column).between(low << RANGE_BITS, (high + 1 << RANGE_BITS) - 1)
            for low, high in spans
        )
        return (
            in_spans
            & self.bloom.may_hold(column)
            & is_in_values(id_range(column), self.ranges, "bigint")
        )

    def may_hold_or_null(self, column: str) -> Column:
        """Like `may_hold`, but also match null keys. The result is never null, so negating it selects all other rows."""
        return is_true(self.may_hold(column)) | F.isnull(column)


def collect_id_ranges(rows: DataFrame, column: str) -> list[int]:
    """Collect the distinct id ranges of a column's values. Null maps to the first range."""
    return [
        range_index
        for (range_index,) in rows.select(id_range(column)).distinct().collect()
    ]


def _word_index(column: str, words: int) -> Column:
    return F.pmod(F.hash(F.col(column).cast("bigint")), F.lit(words))


def _bit_mask(column: str) -> Column:
    """Return an id's bit mask within its word. Each bit position comes from a different 6-bit slice of one hash."""
    positions = (
        f"int(shiftright(xxhash64(bigint(`{column}`)), {6 * i}) & 63)"
        for i in range(_BITS_PER_ID)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
