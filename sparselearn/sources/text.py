"""Training text in and out: scanning, parsing, staging and loss files.

Text lines have no key of their own.  Landed lines carry a ``line_id``
given on landing, which becomes the ``sample_id``; plain text files read by
:func:`scan_lines` get an id from :func:`assign_line_ids`.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselearn.functions.text import (
    LABEL_RANGE,
    format_loss,
    line_reason,
    parse_line,
    render_line,
    tokens,
)
from sparselearn.operators.samples import normalize_labels, rebase_feature_ids
from sparselearn.session import output_dir

SAMPLE_COLUMNS = ["sample_id", "label", "features"]


def scan_lines(
    spark: SparkSession, path: str, min_partitions: int | None = None
) -> DataFrame:
    """Read newline-delimited text files in parallel, one row per line.

    LF, CR LF and CR all end a line and are not kept.  With
    ``min_partitions``, a read that yields fewer splits is spread out.
    """
    lines = spark.read.text(path)
    if min_partitions and lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions)
    return lines


def assign_line_ids(lines: DataFrame, column: str = "line_id") -> DataFrame:
    """Give each scanned line a stable 64-bit id before any shuffle."""
    return lines.withColumn(column, F.monotonically_increasing_id())


def dedupe_landed_lines(landed: DataFrame) -> DataFrame:
    """One row per ``line_id``: redelivered copies of a line count once.

    Copies are whole-row equal, so any representative will do.  Equal text
    under different ids stays: those are separate samples.
    """
    return landed.dropDuplicates(["line_id"])


def parse_lines(lines: DataFrame, line_col: str = "line", any_size: bool = False) -> DataFrame:
    """Add ``label``, one-based ``features`` and ``reason`` to each line.

    ``reason`` is null for a valid training line, else the first of
    ``blank``, ``bad_label``, ``bad_token`` or ``label_range``.
    """
    toks = "__tokens"
    parsed = "__parsed"
    return (
        lines.withColumn(toks, tokens(F.col(line_col)))
        .withColumn(parsed, parse_line(F.col(toks)))
        .withColumn("reason", line_reason(F.col(toks), any_size))
        .withColumn("label", F.col(f"{parsed}.label"))
        .withColumn("features", F.col(f"{parsed}.features"))
        .drop(toks, parsed)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, valid, reason)`` for every line."""
    return parse_lines(lines, any_size=True).select(
        "line_id",
        F.col("reason").isNull().alias("valid"),
        "reason",
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """The lines that cannot be training input, with where they came from."""
    return (
        parse_lines(lines, any_size=True)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file_path", "line_no", "line", "reason")
    )


def parse_samples(lines: DataFrame, any_integer_label: bool = True) -> DataFrame:
    """Valid lines as samples, label as written and ids one-based.

    With ``any_integer_label`` (the reader's rule) a line whose label is an
    integer outside -1, 0, 1 still parses; otherwise it is rejected as the
    trainer's rule demands.
    """
    parsed = parse_lines(lines)
    ok = F.col("reason").isNull()
    if any_integer_label:
        ok = ok | (F.col("reason") == LABEL_RANGE)
    return parsed.where(ok).select(
        F.col("line_id").alias("sample_id"), "label", "features"
    )


def read_sparse(lines: DataFrame, any_integer_label: bool = True) -> DataFrame:
    """Landed lines to normalised samples: -1 read as 0, ids zero-based."""
    return rebase_feature_ids(
        normalize_labels(parse_samples(lines, any_integer_label))
    ).select(*SAMPLE_COLUMNS)


def read_sparse_text(
    spark: SparkSession,
    path: str,
    min_partitions: int | None = None,
    rejected_path: str | None = None,
    any_integer_label: bool = True,
) -> DataFrame:
    """Text files straight to normalised samples (scan, id, parse).

    Each line is parsed once, into a table in the output folder.  Malformed
    lines are written as ``(line, reason)`` to ``rejected_path``, replacing an
    earlier copy, or else beside that table; a warning gives their number and
    folder.
    """
    lines = assign_line_ids(scan_lines(spark, path, min_partitions)).withColumnRenamed(
        "value", "line"
    )
    folder = output_dir(spark, "read_sparse_text")
    parse_lines(lines).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    ok = F.col("reason").isNull()
    if any_integer_label:
        ok = ok | (F.col("reason") == LABEL_RANGE)
    rejected_path = rejected_path or f"{folder}/rejected"
    parsed.where(~ok).select("line", "reason").write.mode("overwrite").parquet(rejected_path)
    if rejected := spark.read.parquet(rejected_path).count():
        warnings.warn(f"{rejected} malformed lines left out, see {rejected_path}", stacklevel=2)
    samples = parsed.where(ok).select(F.col("line_id").alias("sample_id"), "label", "features")
    return rebase_feature_ids(normalize_labels(samples)).select(*SAMPLE_COLUMNS)


def stage_dataset(
    lines: DataFrame,
    samples_path: str,
    quarantine_path: str,
    num_partitions: int | None = None,
) -> dict:
    """Parse landed lines once and store them as a samples table.

    Redelivered copies count once.  Valid lines are written to
    ``samples_path`` and malformed ones, with their origin and reason, to
    ``quarantine_path``; both replace any earlier copy.  The parse runs once:
    its result is written to a staging folder beside the samples and both
    outputs are split from it.  Returns the counts of valid and malformed
    lines.
    """
    unique = dedupe_landed_lines(lines)
    parsed = parse_lines(unique).select(
        "line_id", "file_path", "line_no", "line", "label", "features", "reason"
    )
    staging = samples_path.rstrip("/") + "__parsed"
    parsed.write.mode("overwrite").parquet(staging)
    parsed = lines.sparkSession.read.parquet(staging)
    valid = parsed.where(
        F.col("reason").isNull() | (F.col("reason") == LABEL_RANGE)
    ).select(F.col("line_id").alias("sample_id"), "label", "features")
    samples = rebase_feature_ids(normalize_labels(valid))
    if num_partitions:
        samples = samples.repartition(num_partitions, "sample_id")
    samples.write.mode("overwrite").parquet(samples_path)
    bad = parsed.where(
        F.col("reason").isNotNull() & (F.col("reason") != LABEL_RANGE)
    ).select("line_id", "file_path", "line_no", "line", "reason")
    bad.write.mode("overwrite").parquet(quarantine_path)
    counts = (
        parsed.agg(
            F.count_if(
                F.col("reason").isNull() | (F.col("reason") == LABEL_RANGE)
            ).alias("valid"),
            F.count_if(
                F.col("reason").isNotNull() & (F.col("reason") != LABEL_RANGE)
            ).alias("malformed"),
        )
        .first()
        .asDict()
    )
    return counts


def stage_text(
    spark: SparkSession,
    src: str,
    samples_path: str,
    quarantine_path: str,
    num_partitions: int | None = None,
) -> dict:
    """Stage training text files (plain or gzip) as a samples table.

    Lines get a 64-bit id before any shuffle and keep the file they came
    from; the ids are fixed once the table is written.  Gzip files are not
    splittable, so ``num_partitions`` spreads the parsed samples before the
    write.  Returns the counts of valid and malformed lines.
    """
    lines = spark.read.text(src).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.lit(None).cast("bigint").alias("line_no"),
    )
    return stage_dataset(
        assign_line_ids(lines), samples_path, quarantine_path, num_partitions
    )


def loss_lines(history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Loss history as text: ``line_no = iteration + 1`` and the loss."""
    keys = keys or []
    return history.select(
        *keys,
        (F.col("iteration") + 1).cast("int").alias("line_no"),
        format_loss(F.col("loss")).alias("text"),
    )


def write_loss_history(history: DataFrame, path: str) -> None:
    """Write one loss per line in iteration order, no header, overwriting.

    A history has one row per iteration, so one ordered part file holds it.
    """
    (
        history.select("iteration", format_loss(F.col("loss")).alias("text"))
        .coalesce(1)
        .sortWithinPartitions("iteration")
        .select("text")
        .write.mode("overwrite")
        .text(path)
    )


def render_samples(samples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Samples back to training text: ``(keys..., sample_id, line)``."""
    return samples.select(
        *keys, "sample_id", render_line(F.col("label"), F.col("features")).alias("line")
    )
