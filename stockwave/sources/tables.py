"""Reading the stock and cascade tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwave.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    With ``declared`` the table's declared schema is imposed, so a file with
    extra or retyped columns fails fast instead of flowing on; otherwise the
    schema stored in the files is used.
    """
    reader = spark.read
    if declared and name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(data_dir, name))
