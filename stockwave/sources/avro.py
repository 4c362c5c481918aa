"""Avro datasets: read, write and publish several tables at once.

Spark ships the Avro file format, but the short name ``avro`` is only
registered when the separate spark-avro package is on the class path; the
format class name below works either way.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stockwave.session import path_exists

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read an Avro dataset with the schema stored in its files."""
    return spark.read.format(AVRO_FORMAT).load(path)


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as an unpartitioned Avro directory; an existing path is an error by default."""
    df.write.format(AVRO_FORMAT).mode(mode).save(path)


def publish_datasets(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write each table to its own new Avro directory ``root/<name>``.

    All targets are checked before anything is written, so an existing path
    refuses the whole publication and leaves every directory untouched.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    targets = {name: f"{root.rstrip('/')}/{name}" for name in tables}
    taken = [p for p in targets.values() if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"target paths already exist: {taken}")
    for name, df in tables.items():
        write_avro(df, targets[name])
    return targets
