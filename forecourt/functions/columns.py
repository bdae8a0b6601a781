"""Small helpers for writing projections."""

import json
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias expressions by keyword, so that a projection reads as ``name=expression``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def collection_literal(value: list | Mapping, data_type: str) -> Column:
    """Encode a list or mapping as a single literal.

    Spark constant-folds it once, whereas one literal per entry bloats every query plan.
    """
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def map_lookup(
    key: ColumnOrName, mapping: Mapping, value_type: str = "string"
) -> Column:
    """Look up a string key in a small static mapping, returning null if the key is missing."""
    return F.try_element_at(
        collection_literal(mapping, f"map<string,{value_type}>"), as_column(key)
    )


def is_in_values(value: ColumnOrName, values: Collection, value_type: str) -> Column:
    """Test membership like ``isin``, but with the values encoded as a single array literal."""
    return F.array_contains(
        collection_literal(sorted(values), f"array<{value_type}>"), as_column(value)
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def any_null(column_names: Iterable[str]) -> Column:
    return any_of(F.isnull(name) for name in column_names)


def is_true(condition: ColumnOrName) -> Column:
    """Return a null-safe version of a condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)
