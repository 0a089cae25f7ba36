"""How many rows go to Python at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

TEXT_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Sends rows to Python TEXT_ROWS at a time for the rest of the session. Rows hold whole
    texts, and a batch is held several times over on its way to Python and back."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS))
