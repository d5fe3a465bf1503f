"""Locating and reading the tables of one data folder.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``. Readers take the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROFILES = "profiles"
STRUCTURES = "structures"
TEST_SEQUENCES = "test_sequences"
MODEL_OUTPUTS = "model_outputs"
TRAINING_RUNS = "training_runs"
RUN_METRICS = "run_metrics"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
