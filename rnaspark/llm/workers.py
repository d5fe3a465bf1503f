"""Settings for tasks that hand texts to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rnaspark.session import ship_package

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession, batch_bytes: int = 4 << 20) -> None:
    """Ships the package and limits a batch of rows by its bytes.

    Batches are limited by a number of rows alone unless the session says
    otherwise, and ten thousand long texts do not fit a worker.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(batch_bytes))
