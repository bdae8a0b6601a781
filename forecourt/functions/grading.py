"""Red/yellow/green status thresholds for scorecard KPIs."""

from dataclasses import dataclass
from math import inf
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class KpiThresholds:
    """Inclusive ranges for a KPI's green and yellow statuses. Green takes precedence where they overlap."""

    green: tuple[float, float]
    yellow: tuple[float, float]

    @classmethod
    def floor(cls, green: float, yellow: float) -> Self:
        return cls((green, inf), (yellow, inf))

    @classmethod
    def ceiling(cls, green: float, yellow: float) -> Self:
        return cls((-inf, green), (-inf, yellow))

    def light(self, metric: ColumnOrName) -> Column:
        metric = as_column(metric)
        return (
            F.when(metric.isNull(), "gray")
            .when(metric.between(*self.green), "green")
            .when(metric.between(*self.yellow), "yellow")
            .otherwise("red")
        )
