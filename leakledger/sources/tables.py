"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leakledger.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The stored table as a pattern, which streams read alike if it is one file or a folder of files."""
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table as a DataFrame, with the declared schema when there is one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
