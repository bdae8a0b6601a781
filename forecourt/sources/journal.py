"""Journal of the manually entered submissions that a job has processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import salted_join
from forecourt.sources.layout import Layout
from forecourt.sources.unit_of_work import UnitOfWork
from forecourt.sources.warehouse import Warehouse

ACCEPTED = "ACCEPTED"


class Journal:
    """Stores one row per processed form post, log entry or delivered invoice, with its ``verdict``.

    For exactly-once processing, a job selects new submissions with `unseen`, then writes their results and calls
    `record` in the same unit of work.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, id_column: str, accepted: str = ACCEPTED
    ):
        self.table = warehouse.table(f"journals/{name}", Layout(range_of=id_column))
        self.name = name
        self.identifier = id_column
        self.accepted = accepted

    def unseen(self, submissions_df: DataFrame) -> DataFrame:
        if not self.table.exists():
            return submissions_df
        processed_ids_df = self.table.read().select(self.identifier)
        return salted_join(
            submissions_df,
            processed_ids_df,
            self.identifier,
            "left_anti",
            spread_by=self.identifier,
        )

    def record(self, verdicts_df: DataFrame, work: UnitOfWork) -> None:
        self.table.append(verdicts_df, work)

    def read(self) -> DataFrame:
        return self.table.read()

    def rejected(self) -> DataFrame:
        """Return the submissions that were not applied, with the rejection reason in ``verdict``."""
        return self.read().filter(F.col("verdict") != self.accepted)
