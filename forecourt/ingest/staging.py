"""Load staged rows into a typed table, casting numbers and timestamps from strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.conform import convert_staged
from forecourt.operators.reshape import union_all
from forecourt.sources.folders import staged
from forecourt.sources.warehouse import Warehouse

TYPED_RESERVATION_SCHEMA = """reservation_id bigint, handover_date date, status string, campaign string,
    prepaid_local decimal(18,2), cancelled_at timestamp_ntz"""


def conform_table(
    df: DataFrame, target_schema: str, warehouse: Warehouse, table_name: str
) -> DataFrame:
    """Overwrite a typed table with the rows that cast successfully, and quarantine the rest with their raw values.

    Returns the union of both tables as stored, with the target schema's columns plus ``bad_column``.
    """
    schema = StructType.fromDDL(target_schema)
    converted_df = staged(convert_staged(df, schema))
    is_valid = F.isnull("bad_column")
    typed_df = warehouse.table(f"typed/{table_name}").replace(
        converted_df.filter(is_valid).select(*schema.names)
    )
    quarantined_df = warehouse.table(f"quarantine/{table_name}").replace(
        converted_df.filter(~is_valid)
    )
    return union_all([typed_df, quarantined_df]).select(*schema.names, "bad_column")
