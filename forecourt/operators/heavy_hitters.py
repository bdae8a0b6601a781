"""A compact summary of the most frequent keys (heavy hitters) that can be merged across batches."""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Key = int | str

# At this size, the per-key error of Spark's frequent-items sketch is below 0.1% of the total row count.
NUM_COUNTERS = 3072


@dataclass(frozen=True)
class HeavyHitters:
    """Estimated row counts of the most frequent keys.

    Summaries merge like Misra-Gries counters (Agarwal et al., 2012): regardless of how the rows were batched, merging
    reduces any count by at most ``1 / (counters + 1)`` of the total row count. The estimates only select the execution
    strategy for a key's rows, so estimation errors never affect results.
    """

    counts: Mapping[Key, int] = field(default_factory=dict)
    counters: int = NUM_COUNTERS

    @staticmethod
    def sketch(col_name: str) -> Column:
        """Return an aggregate expression that sketches a column. It can be used as an observed metric during a write."""
        return F.call_function(
            "approx_top_k", F.col(col_name), F.lit(NUM_COUNTERS), F.lit(NUM_COUNTERS)
        )

    @classmethod
    def from_pairs(cls, pairs: Iterable[tuple[Key | None, int]]) -> Self:
        """Build a summary from the output of `sketch` or `pairs`, ignoring null keys."""
        return cls({key: count for key, count in pairs if key is not None})

    @classmethod
    def of(cls, df: DataFrame, col_name: str) -> Self:
        """Compute a summary for data that has no stored one. This scans one column and shuffles only sketches."""
        return cls.from_pairs(df.agg(cls.sketch(col_name)).first()[0])

    @classmethod
    def counted(cls, df: DataFrame, col_name: str) -> Self:
        """Compute exact counts of the most frequent keys, at the cost of shuffling one row per key."""
        return cls.from_pairs(
            df.groupBy(col_name)
            .count()
            .orderBy(F.desc("count"))
            .limit(NUM_COUNTERS)
            .collect()
        )

    @staticmethod
    def blind_below(num_rows: int) -> int:
        """Return the count below which a `sketch` of `num_rows` rows may miss a key: twice its maximum error."""
        return num_rows // 500

    def pairs(self) -> list[tuple[Key, int]]:
        return sorted(self.counts.items())

    def merged(self, other: Self) -> Self:
        totals = (Counter(self.counts) + Counter(other.counts)).most_common()
        decrement = totals[self.counters][1] if len(totals) > self.counters else 0
        return type(self)(
            {key: count - decrement for key, count in totals if count > decrement},
            self.counters,
        )

    def above(self, threshold: int) -> dict[Key, int]:
        return {key: count for key, count in self.counts.items() if count > threshold}

    def top(self, n: int) -> list[Key]:
        return [key for key, _ in Counter(self.counts).most_common(n)]
