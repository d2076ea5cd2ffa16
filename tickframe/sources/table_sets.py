"""Tables that readers see together or not at all.

Every publication writes its tables into a new folder and then adds one row to the list of
versions. That row is a single file, so readers find either the whole new set or the one
before it. A job that stops midway leaves a folder that no version names.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import delete_folder

_VERSIONS = "version BIGINT, folder STRING"


class TableSet:
    """A set of tables under ``path``; one job at a time may publish."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._made: list[str] = []

    def _newest(self) -> tuple[int, str | None]:
        try:
            row = self.spark.read.schema(_VERSIONS).parquet(f"{self.path}/versions").agg(F.max(F.struct("version", "folder"))).first()[0]
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            row = None
        return (row["version"], row["folder"]) if row else (0, None)

    def publish(self, tables: dict[str, DataFrame]) -> None:
        """Write all ``tables``, then make them visible at once."""
        folder = uuid.uuid4().hex
        self._made.append(folder)
        for name, table in tables.items():
            table.write.parquet(f"{self.path}/{folder}/{name}")
        version = self.spark.createDataFrame([(self._newest()[0] + 1, folder)], _VERSIONS)
        version.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def read(self, name: str) -> DataFrame:
        """A table of the newest set."""
        folder = self._newest()[1]
        if folder is None:
            raise LookupError(f"nothing was published under {self.path}")
        return self.spark.read.parquet(f"{self.path}/{folder}/{name}")

    def drop_replaced(self) -> None:
        """Delete the sets that this object published and has replaced since."""
        newest = self._newest()[1]
        for folder in [f for f in self._made if f != newest]:
            delete_folder(self.spark, f"{self.path}/{folder}")
            self._made.remove(folder)


def published(table: DataFrame, path: str, name: str) -> DataFrame:
    """``table``, published under ``path`` as a set of its own and read back."""
    tables = TableSet(table.sparkSession, path)
    tables.publish({name: table})
    return tables.read(name)
