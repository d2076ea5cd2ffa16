"""Landing tables.

Each landing table is one Parquet dataset named after the table inside a data
folder. Reads go through here so that the session zone is UTC and the
columns match the declared schemas; Catalyst prunes columns and pushes filters
into the Parquet scan from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    """Path of a landing table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table and cast it to its declared schema."""
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    schema = schemas.LANDING.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessor for the landing tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.LANDING:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
