"""Readers for the input tables in a data directory."""

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from platemap.schemas import INPUT_TABLES, Columns, to_ddl


def input_path(data_dir: str, table_name: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a directory."""
    base_dir = data_dir if urlparse(data_dir).scheme else os.path.abspath(data_dir)
    return f"{base_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table_name])).parquet(
        input_path(data_dir, table_name)
    )


def create_empty_input(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty input DataFrame for deriving the schemas of the tables a job maintains."""
    return spark.createDataFrame([], to_ddl(columns))
