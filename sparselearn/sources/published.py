"""Tables that are replaced as a whole while others read them.

Each version is written to a folder of its own.  A small file beside them names the
current one, and replacing that file is a single rename.  Readers see the old version
or the new one, whatever happens to the writer on the way.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from sparselearn.session import path_status

CURRENT = "CURRENT"


def _hadoop(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.hadoop.fs


def publish_table(table: DataFrame, path: str) -> str:
    """Make ``table`` the current version of the table published at ``path``.

    Earlier versions stay, for readers that have begun with them.
    """
    spark = table.sparkSession
    version = f"version-{uuid.uuid4().hex}"
    table.write.parquet(os.path.join(path, version))
    fs, settings = _hadoop(spark), spark.sparkContext._jsc.hadoopConfiguration()
    note, current = fs.Path(path, f"{version}.name"), fs.Path(path, CURRENT)
    out = note.getFileSystem(settings).create(note)
    out.writeBytes(version)
    out.close()
    overwrite = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    overwrite[0] = fs.Options.Rename.OVERWRITE
    fs.FileContext.getFileContext(note.toUri(), settings).rename(note, current, overwrite)
    return os.path.join(path, version)


def published_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table published at ``path``, or None."""
    current = os.path.join(path, CURRENT)
    if path_status(spark, current) is None:
        return None
    version = spark.read.text(current).first()[0]
    return spark.read.parquet(os.path.join(path, version))
