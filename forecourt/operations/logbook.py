"""Validate manually entered log entries and load them into six typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.columns import map_lookup
from forecourt.operations.kinds import LOG_KINDS, SHARED_COLUMNS, is_kind
from forecourt.operators.parallel import run_concurrently
from forecourt.operators.reshape import union_all
from forecourt.sources.catalog import OPS_LOGS
from forecourt.sources.journal import Journal
from forecourt.sources.layout import Layout, ranged
from forecourt.sources.warehouse import Warehouse

# Job name shared by every unit of work on the logs.
LOGBOOK = "logbook"
STORED = "STORED"

# The log processed by the daily follow-up, and the column that only the follow-up populates.
MISSING_DOCUMENT = "missing_document"
ESCALATED_ON = "escalated_on"

# JSON column that preserves values entered in columns outside the log's schema.
OTHER_FIELDS = "other_fields"


def validate_entries(entries: DataFrame) -> DataFrame:
    """Apply each log's defaults and add a ``verdict`` column holding `STORED` or the rejection reason."""
    default_status = map_lookup(
        "log_kind", {name: kind.default_status for name, kind in LOG_KINDS.items()}
    )
    required_checks = [
        F.when(is_kind(name) & F.isnull(column), verdict)
        for name, kind in LOG_KINDS.items()
        for column, verdict in kind.required.items()
    ]
    unknown_kind = F.when(~F.col("log_kind").isin(*LOG_KINDS), "UNKNOWN_KIND")
    return entries.withColumns(
        {
            "status": F.coalesce("status", default_status),
            "breached": F.coalesce("breached", F.when(is_kind("ticket"), 0)),
            "verdict": F.coalesce(unknown_kind, *required_checks, F.lit(STORED)),
        }
    )


class Logbook:
    """The six log tables, a quarantine table for invalid entries, and a journal with a receipt for every entry."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        layout = ranged(OPS_LOGS.key, sort_by=("entry_date",))
        self.logs = {
            name: warehouse.table(f"desk/{name}_log", layout) for name in LOG_KINDS
        }
        self.quarantine = warehouse.table(
            "quarantine/ops_logs", Layout(range_of="entry_id")
        )
        self.receipts = Journal(warehouse, "ops_logs", "entry_id", accepted=STORED)

    def create(self) -> None:
        source_schema = StructType.fromDDL(OPS_LOGS.schema)
        for name, table in self.logs.items():
            table.ensure(
                StructType(
                    [source_schema[column] for column in _get_log_columns(name)]
                ).add(OTHER_FIELDS, "string")
            )
        self.logs[MISSING_DOCUMENT].ensure(f"{ESCALATED_ON} date")

    def load(self, entries: DataFrame) -> None:
        """Append each entry that has no receipt yet to its log table, or to quarantine if it is invalid."""
        with self.warehouse.unit_of_work(LOGBOOK) as uow:
            self.create()
            validated_df = uow.keep(
                validate_entries(self.receipts.unseen(entries)).sortWithinPartitions(
                    "log_kind"
                )
            )
            is_valid = F.col("verdict") == STORED
            writes = [
                (table, _to_log_schema(validated_df.filter(is_valid), name))
                for name, table in self.logs.items()
            ]
            writes.append((self.quarantine, validated_df.filter(~is_valid)))
            run_concurrently(
                self.warehouse.spark,
                lambda write: write[0].append(write[1], uow),
                writes,
            )
            receipt_cols = (
                "entry_id",
                "log_kind",
                "entry_date",
                "branch_id",
                "status",
                "breached",
                "verdict",
            )
            self.receipts.record(validated_df.select(*receipt_cols), uow)

    def entries(self) -> DataFrame:
        """Return the union of all log tables in the schema that the reports expect."""
        log_dfs = (
            table.read().withColumn("log_kind", F.lit(name))
            for name, table in self.logs.items()
        )
        return union_all(log_dfs).drop(OTHER_FIELDS, ESCALATED_ON)


def _get_log_columns(log_kind: str) -> tuple[str, ...]:
    return (*SHARED_COLUMNS, *LOG_KINDS[log_kind].columns)


def _to_log_schema(entries: DataFrame, log_kind: str) -> DataFrame:
    extra_json = F.to_json(
        F.struct(
            *entries.drop(*_get_log_columns(log_kind), "log_kind", "verdict").columns
        )
    )
    log_df = entries.filter(is_kind(log_kind)).select(
        *_get_log_columns(log_kind),
        F.when(extra_json != "{}", extra_json).alias(OTHER_FIELDS),
    )
    return (
        log_df.withColumn(ESCALATED_ON, F.lit(None))
        if log_kind == MISSING_DOCUMENT
        else log_df
    )
