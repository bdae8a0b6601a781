"""Parse raw JSON records from the official exchange rate feed into typed rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import DATE_PATTERN, Period
from forecourt.functions.text import cast_if_matches
from forecourt.operators.versions import newest

RATE_COLUMNS = ("valid_from", "valid_to", "rate", "unit")

# Feed fields, in order: rate, unit, valid-from date and valid-to date (inclusive).
_RECORD_SCHEMA = (
    "struct<valor string, unidad string, vigenciadesde string, vigenciahasta string>"
)
_RATE_PATTERN = r"[0-9]{1,10}(?:\.[0-9]{1,4})?"
_UNQUOTED_RATE_PATTERN = (
    r'("valor"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse each record's ``body`` into typed columns and add a ``fault`` error code, null only for valid records."""
    parsed = feed.withColumn("record", _parse_json_object(F.col("body"))).select(
        *feed.columns,
        *alias_columns(
            valid_from=_parse_date_prefix("record.vigenciadesde"),
            valid_to=_parse_date_prefix("record.vigenciahasta"),
            rate=cast_if_matches("record.valor", _RATE_PATTERN, "decimal(14,4)"),
            unit=F.coalesce("record.unidad", F.lit("COP")),
            fault=F.when(F.isnull("record"), "NOT_AN_OBJECT"),
        ),
    )
    field_error = F.when(
        F.isnull("valid_from") | F.isnull("valid_to"), "BAD_DATE"
    ).when(F.isnull("rate"), "BAD_RATE")
    return parsed.withColumn("fault", F.coalesce("fault", field_error))


def get_published_rates(records: DataFrame, period: Period) -> DataFrame:
    """Return valid parsed records starting in `period`, deduplicated to the last received per ``valid_from``."""
    valid_df = records.filter(F.isnull("fault") & period.contains("valid_from"))
    return newest(valid_df, ["valid_from"], "record_no").select(*RATE_COLUMNS)


def _parse_json_object(body: Column) -> Column:
    # Quote numeric rates so their original digits are validated; otherwise Spark would parse them as doubles.
    quoted = F.regexp_replace(body, _UNQUOTED_RATE_PATTERN, '$1"$2"')
    # Spark ignores trailing text after a JSON value. Wrapping the body in an array makes that a parse error.
    values = F.from_json(
        F.concat(F.lit("["), quoted, F.lit("]")),
        f"array<{_RECORD_SCHEMA}>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(body.rlike(r"\}\s*\z") & (F.size(values) == 1), F.get(values, 0))


def _parse_date_prefix(field: str) -> Column:
    return cast_if_matches(F.substring(field, 1, 10), DATE_PATTERN, "date")
