"""Reading the stored tables.

Tables are Parquet files named ``<name>.parquet`` inside one folder. Reads are lazy, so a
job that selects two columns and filters on a third gets column pruning and filter pushdown
into the Parquet scan from Catalyst; nothing here selects columns eagerly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
