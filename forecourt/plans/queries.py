"""Warehouse-wide jobs that run over a directory of extracts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.ingest.queries import ALL_TENANTS_SETTINGS
from forecourt.plans.build import build_marts, count_table_rows
from forecourt.plans.model import open_model, build_warehouse_model
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources.readers import ParquetExtracts
from forecourt.sources.warehouse import open_warehouse
