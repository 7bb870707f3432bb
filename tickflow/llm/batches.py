"""Size of the batches in which Spark hands rows to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Texts and sets may be long, so that Spark's usual 10,000 rows can take hundreds of megabytes.
ROWS = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Lets the session's tasks hand at most ``ROWS`` rows to Python at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS)
