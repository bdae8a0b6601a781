"""Definitions of the six log kinds: their columns, defaults, and which values count as open or severe."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import any_of

SHARED_COLUMNS = (
    "entry_id",
    "entry_date",
    "branch_id",
    "staff_id",
    "topic",
    "status",
    "note",
)
ESCALATED = ("ESCALADA", "ESCALADO")


@dataclass(frozen=True)
class LogKind:
    """Columns and business rules for one kind of log.

    Attributes:
        columns: Columns the log has in addition to `SHARED_COLUMNS`.
        default_status: Status assigned to entries submitted without one.
        open_statuses: Statuses that count as backlog.
        closed_statuses: If set, every status except these counts as backlog.
        severe: Severity values that count as severe.
        required: Maps each required column to the verdict assigned when it is null.
    """

    columns: tuple[str, ...]
    default_status: str
    open_statuses: tuple[str, ...] = ()
    closed_statuses: tuple[str, ...] = ()
    severe: tuple[str, ...] = ()
    required: dict[str, str] = field(default_factory=dict)

    def is_open(self) -> Column:
        """Return a predicate for open entries. A null status is neither open nor closed."""
        status = F.col("status")
        return (
            ~status.isin(*self.closed_statuses)
            if self.closed_statuses
            else status.isin(list(self.open_statuses))
        )

    def is_severe(self) -> Column:
        return F.col("severity").isin(list(self.severe))


LOG_KINDS = {
    "issue": LogKind(
        columns=("vehicle_id", "contract_id", "severity"),
        default_status="ABIERTA",
        open_statuses=("ABIERTA",),
        severe=("ALTA", "CRITICA"),
    ),
    "incident": LogKind(
        columns=("vehicle_id", "contract_id", "severity", "cost_local"),
        default_status="ABIERTO",
        closed_statuses=("CERRADO",),
        severe=("CRITICA",),
    ),
    "checklist": LogKind(
        columns=("checks", "score"),
        default_status="COMPLETO",
        required={"branch_id": "NO_BRANCH"},
    ),
    "transfer": LogKind(
        columns=(
            "to_branch_id",
            "vehicle_id",
            "severity",
            "cost_local",
            "distance_km",
            "duration_hours",
        ),
        default_status="SOLICITADO",
        open_statuses=("SOLICITADO", "APROBADO", "EN_TRANSITO"),
        severe=("URGENTE",),
        required={"vehicle_id": "NO_VEHICLE"},
    ),
    "ticket": LogKind(
        columns=("severity", "breached"),
        default_status="ABIERTO",
        closed_statuses=("RESUELTO", "CERRADO"),
        severe=("URGENTE",),
    ),
    "missing_document": LogKind(
        columns=("contract_id", "severity", "age_days"),
        default_status="PENDIENTE",
        closed_statuses=("SUBSANADO",),
        severe=("ALTA", "CRITICA"),
    ),
}


def is_kind(name: str) -> Column:
    return F.col("log_kind") == name


def match_by_kind(predicate: Callable[[LogKind], Column]) -> Column:
    """Evaluate `predicate` for each entry using the rules of that entry's log kind."""
    return any_of(is_kind(name) & predicate(kind) for name, kind in LOG_KINDS.items())
