"""Command-line job: train from training text and write the loss history.

    spark-submit -m sparselearn DATA_PATH NUM_FEATURES NUM_ITERATIONS STEP_SIZE LOSS_FILE
    python -m sparselearn DATA_PATH NUM_FEATURES NUM_ITERATIONS STEP_SIZE LOSS_FILE

Reads ``label id:value ...`` text from DATA_PATH (any Hadoop path or glob),
trains by full-batch gradient descent (initial weight 0.001, L2 0.01, step
decaying by 0.95) and writes one loss per line, in iteration order, to
LOSS_FILE (a text folder holding one part file).  NUM_FEATURES is accepted
for compatibility and not used: only observed features get weights.  The
trained weights are written as Parquet to ``LOSS_FILE.weights``, and lines that
aren't training input, with the reason, to ``LOSS_FILE.rejected``.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from sparselearn.operators.samples import explode_features
from sparselearn.plans.training import train
from sparselearn.sources.text import read_sparse_text, write_loss_history


def main(argv: list[str]) -> int:
    if len(argv) != 5:
        print(__doc__, file=sys.stderr)
        return 2
    data_path, _num_features, num_iterations, step_size, loss_file = argv
    running = SparkSession.getActiveSession()
    spark = SparkSession.builder.appName("sparselearn-train").getOrCreate()
    rejected = loss_file.rstrip("/") + ".rejected"
    samples = read_sparse_text(
        spark, data_path, rejected_path=rejected, any_integer_label=False
    )
    print(f"malformed lines: {spark.read.parquet(rejected).count()}, kept in {rejected}")
    result = train(explode_features(samples), int(num_iterations), float(step_size))
    write_loss_history(result.history, loss_file)
    result.weights.write.mode("overwrite").parquet(loss_file.rstrip("/") + ".weights")
    for row in result.history.orderBy("iteration").collect():
        print(f"iteration: {row.iteration}, cross-entropy loss: {row.loss:.6f}")
    if running is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
