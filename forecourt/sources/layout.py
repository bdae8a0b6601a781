"""Table layout: keys, partitioning, bucketing and sort order."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import is_in_values

ID_RANGE_COLUMN = "_id_range"
RANGE_BITS = 20

_FILES_PER_RANGE = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """A table's key and partitioning. A partition is the smallest unit that a write replaces.

    Attributes:
        key: Columns that an upsert matches rows on.
        nulls_match: Whether key comparison is null-safe. If not, a row with a null in its key replaces nothing.
        partition_by: Low-cardinality partition columns. Values must be numbers, booleans, dates or plain words.
        derived: SQL expressions for partition columns that are not in the input. These are hidden from readers.
        range_of: ID column by which the table is also range-partitioned. IDs are sequential, so a range holds rows
            created around the same time, and the data a batch touches is independent of the table size.
        buckets: Number of buckets per partition on that ID column, so that joins on it avoid a shuffle.
        sort_by: Columns to sort files by, so that filters can skip row groups. Buckets are sorted by their ID column.
        thin: Whether the table has many small partitions, so that write time is dominated by opening files.
    """

    key: Sequence[str] = ()
    nulls_match: bool = True
    partition_by: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    range_of: str | None = None
    buckets: int = 0
    sort_by: Sequence[str] = ()
    thin: bool = False

    @property
    def folders(self) -> list[str]:
        return (
            [*self.partition_by, ID_RANGE_COLUMN]
            if self.range_of
            else list(self.partition_by)
        )

    @property
    def hidden(self) -> list[str]:
        return [*self.derived, ID_RANGE_COLUMN]

    def with_folders(self, df: DataFrame) -> DataFrame:
        columns = {name: F.expr(sql) for name, sql in self.derived.items()}
        if self.range_of:
            columns[ID_RANGE_COLUMN] = id_range(self.range_of, self._widening)
        return df.withColumns(columns) if columns else df

    def dealt_out(self, df: DataFrame) -> DataFrame:
        """Repartition rows by output file to limit the file count. Adaptive query execution (AQE) splits large files.

        The shuffle is skipped if the shuffle partition count does not exceed the target file count per range. It is
        also skipped for tables partitioned only by ID range: ranges are wide, so one file per task is cheaper.
        """
        if self.thin:
            # AQE coalesces by data size and would write all the files from a single task.
            return df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, *self.folders
            )
        if not self.range_of:
            return df.hint("rebalance", *self.folders) if self.folders else df
        if not (self.buckets or self.partition_by):
            return df
        num_files = self.buckets or 1
        if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) <= min(
            num_files, _FILES_PER_RANGE
        ):
            return df
        bucketed_df = df.withColumn(
            "_file", F.pmod(F.hash(self.range_of), F.lit(num_files))
        )
        return bucketed_df.hint("rebalance", *self.folders, "_file").drop("_file")

    def partition(self) -> Column:
        """Return each row's partition path, relative to the table root."""
        values = {
            name: F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
            for name in self.folders
        }
        return F.concat_ws(
            "/", *[F.concat(F.lit(f"{name}="), value) for name, value in values.items()]
        )

    def partition_of(self, file_path: str) -> str:
        return "/".join(file_path.split("/")[-1 - len(self.folders) : -1])

    def in_partitions(self, paths: Collection[str]) -> Column:
        return is_in_values(self.partition(), paths, "string")

    def in_ranges(self, ranges: Collection[int]) -> Column:
        """Build a filter for rows whose `id_range` is in `ranges`, in a form that allows partition pruning."""
        partition_filter = is_in_values(
            ID_RANGE_COLUMN,
            {range_id >> self._widening for range_id in ranges},
            "bigint",
        )
        return (
            partition_filter & is_in_values(id_range(self.range_of), ranges, "bigint")
            if self._widening
            else partition_filter
        )

    @property
    def _widening(self) -> int:
        """Extra bits to shift IDs by. With many buckets, a partition spans multiple ranges to avoid small files."""
        return max((self.buckets // _FILES_PER_RANGE).bit_length() - 1, 0)


DEFAULT_LAYOUT = Layout()


def ranged(key: Sequence[str], **options) -> Layout:
    """Return a layout that is range-partitioned on the first key column."""
    return Layout(key, range_of=key[0], **options)


def id_range(id_column: str, extra_bits: int = 0) -> Column:
    return F.shiftright(
        F.coalesce(F.col(id_column).cast("bigint"), F.lit(0)), RANGE_BITS + extra_bits
    )
