"""Charge documents and their corrections.

A correction reissues a whole document under a higher revision. The *live* lines of a document are the
current rows of its latest revision that have a non-null bucket and position.

Lines are shuffled once, by document id. Deduplication, revision resolution, the header join and aggregation all
reuse that partitioning. A few skewed documents, such as a standing account, are too large for one task and are
salted in proportion to their row count. Mirrored tables track these documents at load time; raw extracts need a
preliminary count to detect them. Lines stored in a bucketed table need no shuffle.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.charge_codes import category
from forecourt.functions.columns import all_of, map_lookup, alias_columns
from forecourt.functions.money import amount_if_usd
from forecourt.operators.heavy_hitters import HeavyHitters
from forecourt.operators.joins import broadcast_if_small
from forecourt.operators.reshape import union_all
from forecourt.operators.reuse import materialize_if_nonempty, shared
from forecourt.operators.salting import SALT_COLUMN, replicate_for_salts, hashed_salt
from forecourt.operators.versions import newest
from forecourt.settings import DEFAULT_SETTINGS
from forecourt.sources.catalog import TableSpec

MAIN = "M"
SECONDARY_BUCKET = "S"
IS_LIVE_COL = "is_live"
IS_SKEWED_COL = "is_crowded"

# Salt count for a document just above the skew threshold. Larger documents get proportionally more.
_MIN_SALT_COUNT = 8
_SALT_COUNT_COL = "_salts"
_LAST_REVISION_COL = "_last_revision"
_POSITION_COL = "_place"


def has_bucket_and_position() -> Column:
    """Check that a line has a non-null bucket and position, as required for live lines."""
    return F.isnotnull("bucket") & F.isnotnull("line_pos")


def bucket_code_key() -> Column:
    """Build the struct key for the maps returned by `ChargeDocuments.live_sums_by_code`."""
    return F.struct("bucket", "charge_code")


class ChargeDocuments:
    """The charge lines of rentals or of reservations.

    Args:
        rows: The raw extract, or a stored result of `resolved`, which is not resolved again.
        spec: The source table's specification.
        crowded_above: The skew threshold: documents with more rows are salted. It never affects results.
        lengths: The heavy-hitter summary of rows per document collected during mirroring, if the rows were mirrored.
    """

    def __init__(
        self,
        rows: DataFrame,
        spec: TableSpec,
        crowded_above: int = DEFAULT_SETTINGS.crowded_above,
        lengths: HeavyHitters | None = None,
    ):
        self.rows = rows
        self.spec = spec
        self.document = spec.document
        self.crowded_above = crowded_above
        self.lengths = lengths

    def resolved(self) -> DataFrame:
        """Return the latest version of each line in every revision, with an ``is_live`` flag."""
        return (
            self.rows
            if IS_LIVE_COL in self.rows.columns
            else self._resolved_with_salt.drop(SALT_COLUMN, IS_SKEWED_COL)
        )

    def for_storage(self) -> DataFrame:
        """Return the `resolved` lines with ``is_crowded``, which `BucketedDocuments` uses to isolate skewed documents.

        Non-skewed documents are partitioned by id alone, matching the table's bucketing, so need no further shuffle.
        """
        if self._crowded is None or IS_LIVE_COL in self.rows.columns:
            return self._resolved_with_salt.drop(SALT_COLUMN)
        partition_key = F.when(
            F.isnull(_SALT_COUNT_COL), F.col(self.document)
        ).otherwise(F.xxhash64(self.document, SALT_COLUMN))
        partitioned_df = self._salted.withColumn(
            _POSITION_COL, partition_key
        ).repartition(_POSITION_COL)
        return _add_skew_flag(
            self._resolve(partitioned_df, F.col(_LAST_REVISION_COL), _POSITION_COL)
        ).drop(SALT_COLUMN, _POSITION_COL)

    def live_once(self, *columns: str) -> "ChargeDocuments":
        """Resolve the live lines once, keeping the given columns, for reuse in a query that reads them twice."""
        if IS_LIVE_COL in self.rows.columns:
            return self
        live_df = (
            self.resolved()
            .filter(IS_LIVE_COL)
            .select(*self.spec.key, IS_LIVE_COL, "charge_code", "currency", *columns)
        )
        documents = ChargeDocuments(shared(live_df), self.spec, self.crowded_above)
        documents._crowded = self._crowded
        return documents

    def current_lines(self) -> DataFrame:
        """Return the resolved lines with ``category`` and ``amount_usd`` added."""
        return _normalize_lines(self.resolved())

    def live_lines(self) -> DataFrame:
        return self.current_lines().filter(IS_LIVE_COL)

    def live_lines_of(self, headers: DataFrame, how: str = "inner") -> DataFrame:
        """Join live lines to their headers. A left join keeps lines with no matching header."""
        lines = _normalize_lines(self._resolved_with_salt.filter(IS_LIVE_COL))
        if self._crowded is not None:
            headers = replicate_for_salts(self._with_crowding(headers), _salts()).drop(
                _SALT_COUNT_COL, _LAST_REVISION_COL
            )
        return lines.join(headers, self._partitioning, how).drop(
            SALT_COLUMN, IS_SKEWED_COL
        )

    def live_totals(self, *measures: Column) -> DataFrame:
        """Aggregate live lines by document. Documents with no live lines are omitted."""
        return self.live_lines().groupBy(self.document).agg(*measures)

    def live_sums_by_code(self, amount_col: str, output_col: str) -> DataFrame:
        """Build a map per document from `bucket_code_key` to the summed amount of its live lines.

        Lines are pre-aggregated, so the map has one entry per bucket and charge code rather than one per line.
        """
        lines_with_code = self.live_lines().filter(F.isnotnull("charge_code"))
        sums = lines_with_code.groupBy(self.document, "bucket", "charge_code").agg(
            F.sum(amount_col).alias(amount_col)
        )
        entries = F.collect_list(F.struct(bucket_code_key(), amount_col))
        return sums.groupBy(self.document).agg(
            F.map_from_entries(entries).alias(output_col)
        )

    def revenue(self) -> DataFrame:
        """Sum each document's peso revenue over all revisions (as the daily close does) and over live lines only."""
        amount = F.col("amount_local")
        sums = alias_columns(
            revenue_local=F.sum(amount),
            live_revenue_local=F.sum(F.when(F.col(IS_LIVE_COL), amount)),
        )
        return self.resolved().groupBy(self.document).agg(*sums)

    @cached_property
    def _crowded(self) -> DataFrame | None:
        """The skewed documents with their salt count and latest revision, or None if there are none.

        The latest revision is precomputed because each salted partition sees only part of a document.
        """
        df, row_count = self.rows, F.count("*")
        if self.lengths is not None:
            if not (skewed_counts := self.lengths.above(self.crowded_above)):
                return None
            df = df.filter(F.col(self.document).isin(list(skewed_counts)))
            row_count = map_lookup(
                F.col(self.document).cast("string"), skewed_counts, "bigint"
            )
        salt_count = F.when(
            row_count > self.crowded_above,
            (_MIN_SALT_COUNT * row_count / self.crowded_above).cast("int"),
        )
        document_stats = df.groupBy(self.document).agg(
            salt_count.alias(_SALT_COUNT_COL),
            F.max("revision").alias(_LAST_REVISION_COL),
        )
        return materialize_if_nonempty(
            document_stats.dropna(subset=[self.document, _SALT_COUNT_COL])
        )

    @property
    def _partitioning(self) -> list[str]:
        return (
            [self.document] if self._crowded is None else [self.document, SALT_COLUMN]
        )

    def _with_crowding(self, rows: DataFrame) -> DataFrame:
        return rows.join(broadcast_if_small(self._crowded), self.document, "left")

    @cached_property
    def _resolved_with_salt(self) -> DataFrame:
        is_resolved = IS_LIVE_COL in self.rows.columns
        if self._crowded is None:
            df = self.rows if is_resolved else self._resolve(self.rows, F.lit(None))
            return df.withColumn(IS_SKEWED_COL, F.lit(False))
        return _add_skew_flag(
            self._salted
            if is_resolved
            else self._resolve(self._salted, F.col(_LAST_REVISION_COL))
        )

    @cached_property
    def _salted(self) -> DataFrame:
        df = self._with_crowding(self.rows).withColumn(
            SALT_COLUMN, hashed_salt(_salts(), *self.spec.key)
        )
        if IS_LIVE_COL not in df.columns and self.lengths is None:
            # All versions and duplicates of a line get the same salt, so deduplicate first. Mirrors are already unique.
            deduplicated_df = newest(
                df.filter(F.isnotnull(_SALT_COUNT_COL)), self.spec.key
            )
            df = df.filter(F.isnull(_SALT_COUNT_COL)).unionByName(deduplicated_df)
        return df

    def _resolve(
        self, rows: DataFrame, known_revision: Column, *extra_partition_cols: str
    ) -> DataFrame:
        line_key = [
            "revision",
            *[
                name
                for name in self.spec.key
                if name not in (self.document, "revision")
            ],
        ]
        document_window = Window.partitionBy(*extra_partition_cols, *self._partitioning)
        latest_first_window = document_window.orderBy(
            *map(F.desc, [*line_key, self.spec.watermark])
        )
        is_superseded = all_of(
            F.lag(name).over(latest_first_window).eqNullSafe(F.col(name))
            for name in line_key
        )
        running_window = latest_first_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        last_revision = F.coalesce(
            known_revision, F.first("revision").over(running_window)
        )
        flags = {
            "superseded": is_superseded,
            IS_LIVE_COL: (F.col("revision") == last_revision)
            & has_bucket_and_position(),
        }
        return rows.withColumns(flags).filter(~F.col("superseded")).drop("superseded")


class BucketedDocuments(ChargeDocuments):
    """A bucketed fact table of charges that supports header joins and per-document sums without shuffling its lines.

    A bucketed scan uses one task per bucket, so skewed documents are stored in separate partitions and read with
    size-based splits instead.

    Args:
        rows: The table read with size-based splits.
        by_bucket: The same table read with a bucketed scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        by_bucket: DataFrame,
        spec: TableSpec,
        crowded_above: int,
        lengths: HeavyHitters | None,
    ):
        super().__init__(rows, spec, crowded_above, lengths)
        self.by_bucket = by_bucket

    def live_lines_of(self, headers: DataFrame, how: str = "inner") -> DataFrame:
        return self._of_both_kinds(
            lambda documents: documents.live_lines_of(headers, how)
        )

    def live_totals(self, *measures: Column) -> DataFrame:
        return self._of_both_kinds(lambda documents: documents.live_totals(*measures))

    def live_sums_by_code(self, amount_col: str, output_col: str) -> DataFrame:
        return self._of_both_kinds(
            lambda documents: documents.live_sums_by_code(amount_col, output_col)
        )

    def revenue(self) -> DataFrame:
        return self._of_both_kinds(ChargeDocuments.revenue)

    def _of_both_kinds(
        self, transform: Callable[[ChargeDocuments], DataFrame]
    ) -> DataFrame:
        return union_all(map(transform, self._kinds))

    @cached_property
    def _kinds(self) -> list[ChargeDocuments]:
        non_skewed = ChargeDocuments(
            self.by_bucket.filter(~F.col(IS_SKEWED_COL)),
            self.spec,
            lengths=HeavyHitters(),
        )
        skewed = ChargeDocuments(
            self.rows.filter(IS_SKEWED_COL), self.spec, self.crowded_above, self.lengths
        )
        return [non_skewed] if skewed.rows.isEmpty() else [non_skewed, skewed]


def _salts() -> Column:
    return F.coalesce(_SALT_COUNT_COL, F.lit(1))


def _add_skew_flag(lines: DataFrame) -> DataFrame:
    return lines.withColumn(IS_SKEWED_COL, F.isnotnull(_SALT_COUNT_COL)).drop(
        _SALT_COUNT_COL, _LAST_REVISION_COL
    )


def _normalize_lines(lines: DataFrame) -> DataFrame:
    """Add ``category`` and ``amount_usd``, and default a missing ``serial_no`` column to 0.

    Reservation lines have no serial number, so the default lets them use the same key as rental lines.
    """
    serial_default = (
        {} if "serial_no" in lines.columns else {"serial_no": F.lit(0).cast("bigint")}
    )
    return lines.withColumns(
        {
            **serial_default,
            "category": category(),
            "amount_usd": amount_if_usd("amount"),
        }
    )
