"""Let-binding helper for expressions built from higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)
