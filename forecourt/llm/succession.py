"""Look up the next document by id without moving all documents into a single partition.

Documents are split into evenly sized id ranges, and the first row of each range is replicated to the end of the
previous range. Every row's successor is then in its own range. The last document wraps around to the first.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName
from forecourt.llm.shuffles import get_shuffle_partitions

_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class DocumentRing:
    """Documents in circular order by ``doc_id``. All uses of `lead_in_ring` share one shuffle."""

    ranges: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Build a ring from ``doc_id`` and ``text``, replacing null text with an empty string.

        Other columns and rows with a null id are dropped. Rows with the same id are ordered by text.
        """
        num_partitions = get_shuffle_partitions(docs)
        fractions = [
            i / (num_partitions * _RANGES_PER_PARTITION)
            for i in range(num_partitions * _RANGES_PER_PARTITION)
        ]
        quantiles = F.percentile_approx("doc_id", fractions, 10 * len(fractions))
        min_id, boundaries = docs.agg(F.min("doc_id"), quantiles).first()
        starts = sorted({min_id, *(boundaries or ())} - {None})
        starts_col = F.lit(starts).cast("array<long>")

        valid_df = docs.dropna(subset="doc_id").select(
            "doc_id", F.coalesce("text", F.lit("")).alias("text")
        )
        replica_flags = F.when(
            F.array_contains(starts_col, F.col("doc_id")), F.lit([False, True])
        ).otherwise(F.lit([False]))
        range_id = F.size(F.filter(starts_col, lambda start: start <= F.col("doc_id")))
        return cls(
            valid_df.withColumn("is_lent", F.explode(replica_flags))
            .withColumn(
                "range",
                F.pmod(
                    range_id - F.col("is_lent").cast("int"), F.lit(max(len(starts), 1))
                ),
            )
            .repartition(num_partitions, "range")
        )

    def with_column(self, name: str, value: Column) -> Self:
        """Return a new ring with an added column, whose expression may use `lead_in_ring`."""
        return type(self)(self.ranges.withColumn(name, value))

    def rows(self) -> DataFrame:
        """Return the documents without the replicated boundary rows or helper columns."""
        return self.ranges.filter(~F.col("is_lent")).drop("range", "is_lent")


def lead_in_ring(column: ColumnOrName) -> Column:
    """Return the next document's value of a `DocumentRing` column. The column must depend only on its own row."""
    return F.lead(column).over(
        Window.partitionBy("range").orderBy("is_lent", "doc_id", "text")
    )
