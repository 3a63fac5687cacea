"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparselearn.session import output_dir

#: Makes Spark delete the shuffle files of a query when the query ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and read it back.

    Later steps start from the files, so a lost executor costs no more than
    its own tasks, and values that differ between runs of a plan stay fixed.
    Nothing needs the shuffle files of the write any more, so they are deleted.
    """
    spark = df.sparkSession
    path, before = output_dir(spark, name), spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
