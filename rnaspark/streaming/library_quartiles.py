"""Reactivity quartiles kept current as sequencing libraries arrive.

Each library is read once and leaves a small quantile sketch per experiment in
a store. Sketches merge, so the quartiles of all libraries so far come from the
store alone, and a library that arrives again replaces its own sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rnaspark.functions.arrays import clip_negative, wide_array
from rnaspark.operators.profiles import filter_experiments, filter_quality, reactivity_array
from rnaspark.operators.structures import LEADER
from rnaspark.sources.profiles import error_columns, reactivity_columns
from rnaspark.streaming.examples_upsert import merged_folders, record_batch

#: Size of a sketch. Ranks are off by less than 0.2% of the values.
SKETCH_SIZE = 4096
SKETCH_COLUMNS = "experiment_type string, library_n bigint, sketch binary, dataset_name string"
RESULT = ("experiment_type string, dataset_name string, library_n bigint, n bigint, library_median float, "
          "q1 float, median float, q3 float")


def measured_values(profiles: DataFrame) -> DataFrame:
    """Clipped reactivities past the leader of the distinct passing rows, one per row."""
    kept = filter_quality(filter_experiments(profiles))
    wide = [*reactivity_columns(kept.columns).values(), *error_columns(kept.columns)]
    # Hundreds of columns packed into two arrays make a small key for telling rows apart.
    rows = kept.select(*[c for c in kept.columns if c not in wide], reactivity_array(kept).alias("_values"),
                       wide_array(wide, None).alias("_all")).distinct()
    past = F.slice("_values", LEADER + 1, F.greatest(F.size("_values") - LEADER, F.lit(0)))
    values = rows.select("experiment_type", F.explode(past).alias("value"))
    return values.where(F.col("value").isNotNull() & ~F.isnan("value")).withColumn("value", clip_negative(F.col("value")))


def add_library(spark: SparkSession, store: str, name: str, profiles: DataFrame) -> None:
    """Reads one library's profiles and keeps their sketches in ``store``. Only a
    finished library is recorded, so one that was cut short can be added again."""
    sketches = measured_values(profiles).groupBy("experiment_type").agg(
        F.count("*").alias("library_n"), F.kll_sketch_agg_float("value", SKETCH_SIZE).alias("sketch"))
    record_batch(spark, store, name, sketches.withColumn("dataset_name", F.lit(name)))


def read_quartiles(spark: SparkSession, store: str) -> DataFrame:
    """Per experiment and library: its values and median, and the number and
    quartiles of the values of all libraries up to it by name. Reads sketches
    only. Each quartile is a value that occurs, at most 0.2% of the ranks off."""
    folders = sorted(merged_folders(spark, store).values())
    if not folders:
        return spark.createDataFrame([], RESULT)
    sketches = spark.read.schema(SKETCH_COLUMNS).parquet(*[f"{store.rstrip('/')}/{folder}" for folder in folders])
    so_far = Window.partitionBy("experiment_type").orderBy("dataset_name").rowsBetween(Window.unboundedPreceding, 0)
    merged = sketches.withColumns({"n": F.sum("library_n").over(so_far), "all": F.kll_merge_agg_float("sketch", SKETCH_SIZE).over(so_far)})
    quantile = lambda sketch, share: F.kll_sketch_get_quantile_float(sketch, F.lit(share)).cast("float")
    return merged.select("experiment_type", "dataset_name", "library_n", "n", quantile("sketch", 0.5).alias("library_median"),
                         quantile("all", 0.25).alias("q1"), quantile("all", 0.5).alias("median"), quantile("all", 0.75).alias("q3"))
