"""Logistic-regression math as Spark SQL expressions (JVM side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Training constants of the original job: every observed feature starts at
# 0.001, L2 is 0.01 per stored entry, and the step decays by 0.95 per
# iteration.  The log of a class probability is floored at 1e-15.
INIT_WEIGHT = 0.001
L2 = 0.01
DECAY = 0.95
LOG_FLOOR = 1e-15


def sigmoid(margin: Column) -> Column:
    """1 / (1 + exp(-z)) in double precision.

    A very negative margin gives exp overflow to +inf and so exactly 0; a
    NaN margin stays NaN.
    """
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def log_loss(label: Column, probability: Column) -> Column:
    """-ln(max(q, 1e-15)) with q = p for label 1 and 1 - p otherwise.

    ``1 - p`` is kept as written so a saturated p of 1 hits the floor.  NaN
    sorts above every number in Spark, so ``greatest`` keeps a NaN p NaN.
    """
    q = F.when(label == 1, probability).otherwise(F.lit(1.0) - probability)
    return -F.log(F.greatest(q, F.lit(LOG_FLOOR)))


def training_class(label: Column) -> Column:
    """Binary class of a raw label: -1 and 0 are 0, 1 is 1, else null."""
    return (
        F.when(label.isin(-1, 0), F.lit(0))
        .when(label == 1, F.lit(1))
        .otherwise(F.lit(None).cast("int"))
    )


def is_finite(value: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return (
        value.isNotNull()
        & ~F.isnan(value)
        & (F.abs(value) != F.lit(float("inf")))
    )
