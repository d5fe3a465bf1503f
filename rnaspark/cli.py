"""Command-line runner: run one job over a data folder and write its result.

    spark-submit --py-files rnaspark.zip -m rnaspark JOB DATA_DIR OUTPUT [--format parquet|csv]

The session comes from the launcher (master, memory, ``spark.checkpoint.dir``);
the result is written to OUTPUT, which must not exist yet. Intermediate tables
are deleted once it is written.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rnaspark.plans import modeling, preparation, scoring_jobs, training_data, training_runs


def _is_job(value: object) -> bool:
    """Whether a session and a data folder are all that a function needs."""
    if not inspect.isfunction(value):
        return False
    needed = [p.name for p in inspect.signature(value).parameters.values() if p.default is p.empty]
    return needed == ["spark", "data_dir"]


def _jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = (preparation, training_data, scoring_jobs, modeling, training_runs)
    skip = {"load_profiles", "load_structures", "load_test_sequences", "load_model_outputs", "load_log",
            "load_runs", "examples", "residues", "store_examples", "write_submission", "read_submission"}
    jobs = {}
    for module in modules:
        for name, value in vars(module).items():
            if _is_job(value) and not name.startswith("_") and name not in skip \
                    and getattr(value, "__module__", None) == module.__name__:
                jobs[name] = value
    return jobs


def _flat_for_csv(df: DataFrame) -> DataFrame:
    """CSV holds no nested values: arrays, structs and maps become JSON text."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    nested = (T.ArrayType, T.StructType, T.MapType)
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
                       for f in df.schema.fields])


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="rnaspark", description="Run one rnaspark job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    from rnaspark.session import build_session, temporary_tables

    spark = build_session(f"rnaspark-{args.job}")
    with temporary_tables(spark):
        result = jobs[args.job](spark, args.data_dir)
        if args.format == "csv":
            _flat_for_csv(result).write.option("header", True).csv(args.output)
        else:
            result.write.format(args.format).save(args.output)
