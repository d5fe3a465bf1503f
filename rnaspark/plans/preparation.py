"""Preparation jobs: wide measurement rows and structures to examples and
residues, and the audits of their inputs.

Each job takes a session and a data folder holding ``<table>.parquet`` files
and returns a DataFrame. Jobs that store a table write it under the shared
work folder of the session (``spark.checkpoint.dir``) and return the table as
read back.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnaspark.operators import base_pairs as bp
from rnaspark.operators import examples as ex
from rnaspark.operators import profiles as prof
from rnaspark.operators import structures as st
from rnaspark.session import work_path
from rnaspark.sources.examples_store import read_examples, write_examples
from rnaspark.sources.csv_files import DAMAGED_LINE, SOURCE_FILE
from rnaspark.sources.profiles import KNOWN_TYPES, read_marked_profiles, read_profiles, split_profiles_csv
from rnaspark.sources.structures import split_structure_csvs
from rnaspark.sources.tables import PROFILES, STRUCTURES, read_table, table_path


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_profiles(spark, table_path(data_dir, PROFILES))


def load_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STRUCTURES)


def examples(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Examples of both experiments: those in ``store``, or else computed from
    the raw tables (lazy)."""
    if store:
        return read_examples(spark, store).select(*ex.EXAMPLE_COLUMNS)
    return ex.prepare_examples(load_profiles(spark, data_dir), load_structures(spark, data_dir))


def residues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residue table of both experiments, computed from the raw tables (lazy)."""
    return ex.residues_from_tables(load_profiles(spark, data_dir), load_structures(spark, data_dir))


def store_examples(spark: SparkSession, data_dir: str, out_path: str | None = None) -> str:
    """Prepare examples and write them partitioned by experiment and split, to
    a folder that holds none yet. Returns the examples path. Rows of unknown
    experiments are set aside by ``quarantine_unknown_experiments``."""
    out = out_path or work_path(spark, "examples")
    raw = load_profiles(spark, data_dir)
    write_examples(ex.prepare_examples(raw, load_structures(spark, data_dir)), f"{out}/examples")
    return f"{out}/examples"


def prepare_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation examples, one per measured sequence and experiment,
    as stored (partitioned by experiment and split)."""
    path = store_examples(spark, data_dir)
    return read_examples(spark, path).select(*ex.EXAMPLE_COLUMNS)


def bucket_inputs(spark: SparkSession, data_dir: str, name: str, buckets: int = 200, out_path: str | None = None) -> None:
    """Stores kept profiles and chosen structures as the catalog tables
    ``<name>_profiles`` and ``<name>_structures``, bucketed by sequence, so that
    ``examples_from_buckets`` can prepare examples again and again without moving them."""
    out = out_path or work_path(spark, "bucketed-inputs")
    for table, rows in (("profiles", prof.kept_profiles(load_profiles(spark, data_dir))),
                        ("structures", ex.chosen_structures(load_structures(spark, data_dir)))):
        # One task per bucket: else each task writes a file for every bucket.
        (rows.repartition(buckets, "sequence").write.bucketBy(buckets, "sequence").sortBy("sequence")
         .option("path", f"{out}/{table}").saveAsTable(f"{name}_{table}"))


def examples_from_buckets(spark: SparkSession, name: str, leader: int = ex.LEADER, seed: int = ex.SPLIT_SEED) -> DataFrame:
    """Examples from the tables of ``bucket_inputs``, with any leader length and
    split seed. Both sides lie in the same buckets, so the join moves no rows."""
    joined = spark.table(f"{name}_profiles").join(spark.table(f"{name}_structures").hint("merge"), "sequence")
    return ex.build_examples(joined, leader, seed)


def prepare_from_csv(spark: SparkSession, profiles_path: str, structure_paths: Mapping[str, str],
                     out_path: str | None = None) -> DataFrame:
    """Examples straight from CSV exports: one path (file or folder) of
    measurements, and one of structures for each folding source.

    Writes ``examples`` under ``out_path``, partitioned by experiment and split.
    Measurement rows that can't be read go to ``unreadable`` there, with all
    columns as written, damaged lines of structures to ``damaged_structures``;
    their numbers are logged as a warning.
    """
    out = out_path or work_path(spark, "examples-from-csv")
    profiles, unreadable = split_profiles_csv(spark, profiles_path)
    structures, damaged = split_structure_csvs(spark, structure_paths)
    for rows, place in ((unreadable, f"{out}/unreadable"), (damaged, f"{out}/damaged_structures")):
        rows.write.parquet(place)
        lost = spark.read.schema(rows.schema).parquet(place).count()
        if lost:
            logging.getLogger(__name__).warning("%d rows can't be read; see %s", lost, place)
    write_examples(ex.prepare_examples(profiles, structures), f"{out}/examples")
    return read_examples(spark, f"{out}/examples").select(*ex.EXAMPLE_COLUMNS)


def combine_exports(spark: SparkSession, exports_path: str, out_path: str | None = None) -> DataFrame:
    """One profile table from a folder of measurement exports, whose files may
    order their columns differently and hold other positions.

    One pass writes ``out_path`` partitioned by ``damaged``: whole rows with their
    reactivities packed into an array, and apart from them every line that
    can't be read, with its file. Returns the whole rows.
    """
    out = out_path or work_path(spark, "combined-exports")
    marked = read_marked_profiles(spark, exports_path)
    for name, dtype in KNOWN_TYPES.items():
        if name not in marked.columns:
            marked = marked.withColumn(name, F.lit(None).cast(dtype))
    packed = prof.pack_profiles(marked, keep=(*KNOWN_TYPES, SOURCE_FILE, DAMAGED_LINE))
    packed.withColumn("damaged", F.col(DAMAGED_LINE).isNotNull()).write.partitionBy("damaged").parquet(out)
    schema = packed.schema.add("damaged", "boolean")
    return spark.read.schema(schema).parquet(out).where(~F.col("damaged")).select(*KNOWN_TYPES, "reactivity")


def parse_residues(spark: SparkSession, data_dir: str) -> DataFrame:
    """One encoded row per measured base position."""
    return residues(spark, data_dir)


def base_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every predicted base pair of the kept profiles with both reactivities."""
    return bp.base_pairs(ex.joined_profiles(load_profiles(spark, data_dir), load_structures(spark, data_dir)))


def prepare_examples_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples exactly as the original preparation wrote them."""
    return ex.prepare_examples_literal(load_profiles(spark, data_dir), load_structures(spark, data_dir))


def parse_residues_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residue rows as the original parsing wrote them (shifted tracks)."""
    return ex.parse_residues_literal(load_profiles(spark, data_dir), load_structures(spark, data_dir))


def pack_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows with the reactivity columns packed into one array."""
    return prof.pack_profiles(load_profiles(spark, data_dir))


def profile_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.quality_summary(load_profiles(spark, data_dir))


def quarantine_unknown_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of unknown experiments, written apart with all their columns and
    summarised per key."""
    out = work_path(spark, "quarantine")
    raw = load_profiles(spark, data_dir)
    prof.unknown_experiments(raw).write.parquet(out)
    return prof.quarantine_report(spark.read.parquet(out))


def invalid_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.invalid_sequences(load_profiles(spark, data_dir))


def duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.duplicate_profiles(load_profiles(spark, data_dir))


def experiment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.experiment_coverage(load_profiles(spark, data_dir))


def choose_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.choose_structure(load_structures(spark, data_dir))


def structure_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.structure_conflicts(load_structures(spark, data_dir))


def structure_length_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed structures, written apart from the chosen ones and returned."""
    out = work_path(spark, "structure-quarantine")
    st.malformed_structures(load_structures(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def pairing_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.pairing_class_counts(load_structures(spark, data_dir))


def rank_structure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folding sources by how well their structures agree with kept measurements."""
    return st.rank_sources(prof.kept_profiles(load_profiles(spark, data_dir)), load_structures(spark, data_dir))


def unmatched_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing measurements that find no structure, and structures no profile uses."""
    raw = load_profiles(spark, data_dir)
    structures = load_structures(spark, data_dir)
    structure_seqs = structures.select("sequence").distinct()
    # Distinct first: a partial aggregate collapses replicated rows inside each
    # task, so a heavily measured construct is one row per task in the join.
    passing = prof.filter_quality(prof.filter_experiments(raw)).select(
        "sequence_id", "experiment_type", "sequence").distinct()
    lost = (passing.join(structure_seqs, "sequence", "left_anti")
            .groupBy("sequence_id", "experiment_type").agg(F.min("sequence").alias("sequence")))
    profile_seqs = raw.select("sequence").distinct()
    unused = structure_seqs.join(profile_seqs, "sequence", "left_anti")
    return lost.select(F.lit("profile").alias("side"), "sequence_id", "experiment_type", "sequence").unionByName(
        unused.select(F.lit("structure").alias("side"),
                      F.lit(None).cast("string").alias("sequence_id"),
                      F.lit(None).cast("string").alias("experiment_type"),
                      "sequence"))
