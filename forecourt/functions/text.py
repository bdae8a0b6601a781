"""Cleaning and parsing of manually entered text. Only U+0020 is trimmed, and only ASCII digits count as digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column


def is_not_blank(value: ColumnOrName) -> Column:
    """Return a filter predicate that excludes null, empty and all-space values."""
    return F.trim(value) != ""


def empty_to_null(value: ColumnOrName) -> Column:
    return F.nullif(as_column(value), F.lit(""))


def trim_to_null(value: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(value))


def cast_if_matches(value: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast a string if it fully matches a regex, otherwise return null.

    Spark's casts alone are too lenient here: they accept padding, exponents and partial dates.
    """
    text = as_column(value)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def concat_distinct(value: ColumnOrName, separator: str) -> Column:
    """Aggregate a group's distinct values into a sorted, delimited string, or null if there are none.

    Values are deduplicated before the shuffle, so cost scales with a group's cardinality rather than its row count.
    """
    distinct_values = F.sort_array(F.collect_set(value))
    return F.when(F.size(distinct_values) > 0, F.array_join(distinct_values, separator))
