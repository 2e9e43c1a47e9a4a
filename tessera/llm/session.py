"""What the jobs of this package need of a session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.session import checkpoint_root

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Texts are long rows: this many of them fill a batch for a Python worker.
TEXTS_PER_BATCH = 500


def prepare_session(spark: SparkSession) -> None:
    """Find the checkpoint folder and keep batches of texts small; a smaller batch size that is set stays."""
    checkpoint_root(spark)
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH_ROWS, TEXTS_PER_BATCH)
