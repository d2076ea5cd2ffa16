"""Cut a frame's lineage by writing it to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.session import scratch_path


def small_batches(spark: SparkSession, size: int = 8 << 20) -> None:
    """Have Spark pass at most about ``size`` bytes at a time to Python, from now on in this session.

    Both the JVM and its Python workers keep buffers as large as the largest batch.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def stored(frame: DataFrame) -> DataFrame:
    """``frame``, computed once and read back as a table in the session's checkpoint folder.

    Spark knows the size of such a table, so it broadcasts it in joins only if it is small.
    """
    path = scratch_path(frame.sparkSession, "stored")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
