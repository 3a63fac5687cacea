"""Questions about what came before or after a row, asked of very long histories.

A single customer, feature or user may own a large share of all rows.  Neither
function here needs all rows of one key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparselearn.session import checkpoint_dir, shuffle_partitions


def microseconds(time: Column) -> Column:
    """Microseconds since 1970 of a timestamp, with or without a time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def sums_before(table: DataFrame, keys: Sequence[str], order: str, sums: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``table`` with what the earlier rows of the same ``keys`` sum up to.

    ``table`` has one row per ``keys`` and ``order``, none of them null.  Adds a
    column ``<name>_before`` for each of ``sums``; the first row of a key has 0.

    Rows are partitioned by ranges of ``keys`` and ``order``, and each partition
    sums up its own.  Only the last key of a partition can go on in the next one, so
    all that partitions need to know of each other is one row for each of them.
    """
    spark = table.sparkSession
    checkpoint_dir(spark)
    partitions = partitions or shuffle_partitions(spark)
    keys, sums = list(keys), list(sums)
    # Fixed by the checkpoint: a second run might cut the ranges elsewhere.
    ranged = (
        table.repartitionByRange(partitions, *keys, order)
        .withColumn("__part", F.spark_partition_id())
        .checkpoint()
    )
    own = ranged.groupBy("__part", *keys).agg(*(F.sum(s).alias(s) for s in sums))
    last = own.groupBy("__part").agg(F.max(F.struct(*keys, *sums)).alias("last")).select("__part", "last.*")

    def earlier(order: str, *by: str) -> Window:
        return Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    until = last.select(*keys, "__part", *(F.coalesce(F.sum(s).over(earlier("__part", *keys)), F.lit(0)).alias(f"__{s}_until") for s in sums))
    whole = last.groupBy(*keys).agg(*(F.sum(s).alias(f"__{s}_whole") for s in sums))
    inside = ranged.repartition(partitions, "__part", *keys).withColumns({f"__{s}_inside": F.sum(s).over(earlier(order, "__part", *keys)) for s in sums})
    known = inside.join(F.broadcast(until), [*keys, "__part"], "left").join(F.broadcast(whole), keys, "left")
    # A partition that a key doesn't end is the last one that holds it.
    return known.select(
        *table.columns,
        *(
            (F.coalesce(f"__{s}_inside", F.lit(0)) + F.coalesce(f"__{s}_until", f"__{s}_whole", F.lit(0))).alias(f"{s}_before")
            for s in sums
        ),
    )


def followed_within(asked: DataFrame, answers: DataFrame, keys: Sequence[str], at: str, span: int) -> DataFrame:
    """``asked`` with ``followed``: has it a later row in ``answers``, by at most ``span``?

    Both tables have the columns ``keys`` and the whole number ``at``, none of them
    null; ``span`` has the same unit.  Rows of one key that are further apart than
    two spans never meet in a task.
    """
    keys = list(keys)
    number = F.floor(F.col(at) / F.lit(span)).cast("bigint")
    answered = answers.select(*keys, at, F.explode(F.array(number, number - 1)).alias("__span"), F.col(at).alias("__answer")).distinct()
    rows = asked.withColumns({"__span": number, "__asked": F.lit(True)}).unionByName(answered, allowMissingColumns=True)
    # Latest first, so that the window only ever grows.
    later = Window.partitionBy(*keys, "__span").orderBy(-F.col(at)).rangeBetween(Window.unboundedPreceding, -1)
    soon = F.coalesce(F.min("__answer").over(later) - F.col(at) <= span, F.lit(False))
    return rows.withColumn("followed", soon).where("__asked").select(*asked.columns, "followed")
