"""Collect metrics while a DataFrame is written, avoiding a second scan."""

from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from forecourt.functions.columns import alias_columns


class ObservedMetrics:
    """Aggregate metrics collected during the first action on the observed DataFrame.

    Spark counts only the successful attempt of a task, but may rerun tasks upstream of a shuffle after losing an
    executor. Counts and sums are therefore exact only if no shuffle follows; sets, minimums and maximums always are.
    """

    def __init__(self, **measures: Column):
        self.measures = measures
        self._observation = Observation()

    def on(self, df: DataFrame) -> DataFrame:
        return (
            df.observe(self._observation, *alias_columns(**self.measures))
            if self.measures
            else df
        )

    def get(self, name: str, default: Any = None) -> Any:
        """Return a metric's value. Only call this after the action has run."""
        return self._values.get(name, default)

    @cached_property
    def _values(self) -> dict[str, Any]:
        """The observed values. Spark reports none if it optimized the observed node away as an empty relation."""
        return (
            self._observation.get
            if self.measures and self._observation._jo.getRow().length()
            else {}
        )
