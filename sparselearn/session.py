"""Session helpers: table loading, checkpoint and output folders.

Every job in the package takes its input folder as an argument.  Lineage is
cut with reliable checkpoints in the folder named by ``spark.checkpoint.dir``
(or one set on the SparkContext).  Only a local-mode session without that
setting gets a fresh temporary folder, so nothing on a cluster ever lands on
one machine's disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.sparselearn.output.dir"
MAX_BROADCAST_CONF = "spark.sparselearn.maxBroadcastWeights"
DEFAULT_MAX_BROADCAST_WEIGHTS = 2_000_000
#: Rows that one task sorts or sums up at once, about 100 MB of them.
ROWS_PER_TASK = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it up if needed.

    The session's ``spark.checkpoint.dir`` wins.  Without it, a local-mode
    session gets a new temporary folder; any other master must name a shared
    folder, because a checkpoint on one machine dies with that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparselearn-ckpt-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster"
        )
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables and files a job writes.

    ``spark.sparselearn.output.dir`` names the root; otherwise the jobs write
    beside the checkpoints, which are on shared storage by construction.
    Each call gets its own sub-folder so concurrent jobs never collide.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "outputs")
    return os.path.join(root, name, uuid.uuid4().hex[:12])


def path_status(spark: SparkSession, path: str) -> str | None:
    """``"folder"``, ``"file"`` or None if there is nothing at ``path``.

    Asks the path's own file system, so it holds for any path Spark can read.
    """
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(sc._jsc.hadoopConfiguration())
    if not files.exists(target):
        return None
    return "folder" if files.getFileStatus(target).isDirectory() else "file"


def max_broadcast_weights(spark: SparkSession) -> int:
    """Largest model, in weight rows, that training may broadcast."""
    return int(
        spark.conf.get(MAX_BROADCAST_CONF, str(DEFAULT_MAX_BROADCAST_WEIGHTS))
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(table: DataFrame) -> int:
    """How many partitions keep the memory of a task the same, however long ``table`` is.

    Counts the rows, which takes no more than the files' footers for a stored table.
    """
    return max(shuffle_partitions(table.sparkSession), table.count() // ROWS_PER_TASK)


@contextmanager
def _known_partitioning(spark: SparkSession) -> Iterator[None]:
    """Plan a cached layout without adaptive execution.

    A cache planned adaptively reports an unknown partitioning, so every
    later aggregate or join on its key would shuffle it again.  Planned
    statically, the cache keeps its hash partitioning by sample and the
    per-sample sums and the residual join run without an exchange.  Only
    the cached plan is affected; the setting is restored at once.
    """
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def persist_planned(df: DataFrame) -> DataFrame:
    """Cache a table so that later jobs know how it is partitioned."""
    with _known_partitioning(df.sparkSession):
        return df.persist(StorageLevel.MEMORY_AND_DISK)
