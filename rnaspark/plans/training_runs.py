"""Training-log jobs: cleaning, per-epoch losses, checkpoints, early
stopping, divergence, resumed runs, arrival delays and run summaries.

Each job takes a session and a data folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rnaspark.operators import training_log as tl
from rnaspark.sources.tables import RUN_METRICS, TRAINING_RUNS, read_table


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RUN_METRICS)


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAINING_RUNS)


def clean_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.clean_run_metrics(load_log(spark, data_dir))


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load_log(spark, data_dir)
    return tl.epoch_loss(tl.last_attempts(tl.clean_log(log), log))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.best_epoch(tl.clean_log(load_log(spark, data_dir)))


def early_stop_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.early_stopping(tl.clean_log(load_log(spark, data_dir)))


def diverged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.diverged_runs(tl.clean_log(load_log(spark, data_dir)), load_runs(spark, data_dir))


def hyperparameter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.hyperparameter_comparison(tl.clean_log(load_log(spark, data_dir)), load_runs(spark, data_dir))


def resumed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.resumed_runs(load_log(spark, data_dir))


def late_metric_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.late_arrivals(load_log(spark, data_dir))


def training_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.training_run_summary(tl.clean_log(load_log(spark, data_dir)), load_runs(spark, data_dir))
