"""Rebuild the stored fact tables and marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.exchange.rates import require_one_rate_per_day
from forecourt.functions.columns import alias_columns
from forecourt.operators.reshape import union_all
from forecourt.plans.model import DERIVATIONS, Model
from forecourt.sources.readers import create_literal_df

ALL_MARTS = tuple(DERIVATIONS)


def build_marts(model: Model) -> dict[str, DataFrame]:
    """Write every fact table and mart in dependency order, replacing the previous versions once all are complete."""
    tables = model.build(ALL_MARTS)
    require_one_rate_per_day(tables["daily_fx_rates"])
    return tables


def count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the rows of each table, including empty tables, in a single stage."""
    spark = next(iter(tables.values())).sparkSession
    table_names = create_literal_df(
        spark, ({"table_name": name} for name in tables), "table_name string"
    )
    tagged_dfs = [
        df.select(*alias_columns(table_name=F.lit(name), row=F.lit(1)))
        for name, df in tables.items()
    ]
    return (
        union_all([table_names, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.count("row").alias("row_count"))
    )
