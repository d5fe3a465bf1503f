"""Streaming and incremental jobs on logs and measurement rows built here:
their final tables equal the batch definitions, across a stop and restart,
late rows and a batch merged twice.

The training-log rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rnaspark.operators import training_log as tl
from rnaspark.streaming import examples_upsert as eu
from rnaspark.streaming import training_log_streams as tls
from rnaspark.streaming.keyed_table import write_version

LOG_SCHEMA = ("run_id bigint, epoch int, step bigint, metric string, value double, batch_size int, "
              "logged_at timestamp_ntz, received_at timestamp_ntz")


def _log_rows():
    t = dt.datetime(2023, 10, 1)
    rows = []
    for epoch in range(3):
        for step in range(4):
            s = epoch * 10 + step
            logged = t + dt.timedelta(minutes=s)
            rows.append((1, epoch, s, "train_loss_step", 0.5 - 0.01 * s, 2 if step < 3 else 1, logged, logged))
        logged = t + dt.timedelta(minutes=epoch * 10 + 5)
        rows.append((1, epoch, epoch * 10 + 5, "val_loss", 0.6 - 0.1 * epoch, 4, logged, logged))
    late = t + dt.timedelta(minutes=2)
    # A late re-log of step 1 (later logged_at, arriving days later) and a NULL and a NaN value.
    rows.append((1, 0, 1, "train_loss_step", 0.2, 2, late + dt.timedelta(hours=1), late + dt.timedelta(days=2)))
    rows.append((2, 0, 0, "train_loss_step", None, 2, t, t))
    rows.append((2, 0, 1, "train_loss_step", float("nan"), 2, t, t + dt.timedelta(minutes=1)))
    rows.append((2, 0, 1, "train_loss_step", float("nan"), 2, t, t + dt.timedelta(minutes=1)))
    return rows


def _write_chunks(spark, rows, inbox, chunks):
    rows = sorted(rows, key=lambda r: r[7])
    size = -(-len(rows) // chunks)
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.parquet(f"{inbox}/chunk_{i:03d}")


def test_epoch_losses_stream_equals_batch_across_restart(spark):
    root = tempfile.mkdtemp(prefix="rnaspark-stream-")
    rows = _log_rows()
    inbox = os.path.join(root, "inbox")
    ordered = sorted(rows, key=lambda r: r[7])
    half = len(ordered) // 2
    _write_chunks(spark, ordered[:half], inbox + "/a", 2)
    checkpoint, table = os.path.join(root, "cp"), os.path.join(root, "table")
    tls.run_epoch_losses(spark, f"{inbox}/*/*", checkpoint, table, max_files_per_trigger=1)
    _write_chunks(spark, ordered[half:], inbox + "/b", 2)
    tls.run_epoch_losses(spark, f"{inbox}/*/*", checkpoint, table, max_files_per_trigger=1)
    streamed = {(r.run_id, r.epoch): r for r in tls.read_epoch_losses(spark, table).collect()}
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    batch = {(r.run_id, r.epoch): r for r in tl.epoch_loss(tl.last_attempts(tl.clean_log(log), log)).collect()}
    assert set(streamed) == {(1, 0), (1, 1), (1, 2), (2, 0)}
    for key, b in batch.items():
        s = streamed[key]
        if key == (2, 0):
            assert s.train_loss != s.train_loss  # NaN propagates
        else:
            assert abs(s.train_loss - b.mean_loss) < 1e-12
            assert abs(s.train_loss_weighted - b.weighted_loss) < 1e-12
    assert abs(streamed[(1, 2)].val_loss - 0.4) < 1e-12
    # The default takes every arrived file in one micro-batch: same table.
    table2 = os.path.join(root, "table2")
    tls.run_epoch_losses(spark, f"{inbox}/*/*", os.path.join(root, "cp2"), table2)
    at_once = {(r.run_id, r.epoch): r for r in tls.read_epoch_losses(spark, table2).collect()}
    assert set(at_once) == set(streamed)
    for key, r in at_once.items():
        for name in tls.LOSS_FIELDS:
            a, b = getattr(r, name), getattr(streamed[key], name)
            assert (a is None and b is None) or (a != a and b != b) or abs(a - b) < 1e-12, (key, name)


def test_divergence_alert_once_per_run(spark):
    root = tempfile.mkdtemp(prefix="rnaspark-alerts-")
    rows = _log_rows()
    inbox = os.path.join(root, "inbox")
    _write_chunks(spark, rows, inbox, 3)
    table, raised = os.path.join(root, "alerts"), os.path.join(root, "raised")
    tls.run_divergence_alerts(spark, f"{inbox}/*", os.path.join(root, "cp"), table, raised,
                              max_files_per_trigger=1)
    alerts = tls.read_alerts(spark, table).collect()
    assert [(a.run_id, a.first_epoch, a.first_metric) for a in alerts] == [(2, 0, "train_loss_step")]
    assert tls.read_raised(spark, raised).count() == 1
    # A replayed batch adds its rows again; each run still has one alert.
    again = spark.read.parquet(raised).drop("version")
    for version in range(3):
        write_version(again, raised, version)
    assert tls.read_raised(spark, raised).count() == 1


def test_examples_merge_matches_full_rebuild(spark, small_dir):
    from rnaspark.plans.preparation import examples, load_profiles, load_structures

    profiles = load_profiles(spark, small_dir)
    structures = load_structures(spark, small_dir)
    table = tempfile.mkdtemp(prefix="rnaspark-merge-") + "/examples"
    names = sorted(r[0] for r in profiles.select("dataset_name").distinct().collect())
    for name in reversed(names):
        eu.merge_batch(spark, table, name, profiles.where(F.col("dataset_name") == name))
    eu.merge_batch(spark, table, names[0], profiles.where(F.col("dataset_name") == names[0]))
    merged = eu.read_merged(spark, table, structures)
    full = examples(spark, small_dir).select(*merged.columns)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    assert eu.merged_batches(spark, table) == set(names)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merged_profiles_are_chosen_before_structures(spark, order, tmp_path):
    """The fuller profile of a key has no structure: a full rebuild drops the key."""
    shape = "sequence_id string, sequence string, experiment_type string, SN_filter int, " + ", ".join(
        f"reactivity_{i:04d} float" for i in range(1, 31))
    batches = [spark.createDataFrame([("x", base * 30, "DMS_MaP", 1, *[0.5] * n, *[None] * (30 - n))], shape) for base, n in (("A", 30), ("C", 28))]
    structures = spark.createDataFrame([("C" * 30, "." * 30, "fold_a")], "sequence string, hotknots string, source string")
    table = str(tmp_path / "t")
    for i in order:
        eu.merge_batch(spark, table, str(i), batches[i])
    assert eu.read_merged(spark, table, structures).count() == 0

    # A stop in a repeated merge leaves written data without a record: nothing is lost.
    eu.kept_profiles(batches[0]).write.parquet(f"{table}/profiles-unrecorded")
    assert eu.merged_batches(spark, table) == {"0", "1"} and eu.read_merged(spark, table, structures).count() == 0


def test_many_versions_stay_few_folders(spark, tmp_path):
    from rnaspark.session import list_names
    from rnaspark.streaming.compaction import live_pieces
    from rnaspark.streaming.keyed_table import compact_versions, read_latest

    table, schema, expected = str(tmp_path / "t"), "k bigint, v string", {}
    for version in range(30):
        rows = [(k, f"{version}") for k in (version % 7, version % 3, 100 + version)]
        write_version(spark.createDataFrame(rows, schema).coalesce(1), table, version)
        expected |= dict(rows)
        compact_versions(spark, table, ["k"], schema, before=version, fan_in=3)
        if version % 9 == 5:
            assert dict(map(tuple, read_latest(spark, table, ["k"], schema).collect())) == expected
    assert dict(map(tuple, read_latest(spark, table, ["k"], schema).collect())) == expected
    versions = [n for n in list_names(spark, table) if n.startswith("version=")]
    live = live_pieces(spark, table, versions)
    assert len(versions) == 30 and len(live) <= 6 and set().union(*live.values()) == set(versions)


def test_merged_batches_are_replaced_after_compaction(spark, tmp_path):
    """A batch delivered again wins over the merge that holds its earlier data."""
    shape = "sequence_id string, sequence string, experiment_type string, SN_filter int, " + ", ".join(
        f"reactivity_{i:04d} float" for i in range(1, 31))
    batch = lambda name, value: spark.createDataFrame([(name, "A" * 30, "DMS_MaP", 1, *[value] * 30)], shape)
    structures = spark.createDataFrame([("A" * 30, "." * 30, "fold_a")], "sequence string, hotknots string, source string")
    for name in "abcd":
        eu.merge_batch(spark, str(tmp_path), name, batch(name, 0.5), fan_in=2)
    assert any("rows-" in str(p) for p in (tmp_path / "_compacted").iterdir())
    eu.merge_batch(spark, str(tmp_path), "b", batch("b", 0.25), fan_in=2)
    got = {r.sequence_id: r.reactivity[0] for r in eu.read_merged(spark, str(tmp_path), structures).collect()}
    assert got == {"a": 0.5, "b": 0.25, "c": 0.5, "d": 0.5}


def test_merge_log_is_read_in_one_job(spark, tmp_path):
    table = str(tmp_path / "t")
    assert eu.merged_folders(spark, table) == {}
    for rows, name in enumerate(["a", "b", "a"], start=1):
        eu.record_batch(spark, table, name, spark.range(rows))
    spark.sparkContext.setJobGroup("read merge log", "")
    try:
        folders = eu.merged_folders(spark, table)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("read merge log")) == 1
    # The later record of a batch counts.
    assert {name: spark.read.parquet(f"{table}/{folder}").count() for name, folder in folders.items()} == {"a": 3, "b": 2}


def test_a_batch_reads_the_log_of_its_own_runs(spark, tmp_path):
    log, t = str(tmp_path / "log"), dt.datetime(2023, 10, 1)
    rows = lambda *runs: spark.createDataFrame([(run, 0, 0, "val_loss", 0.5, 2, t, t) for run in runs], LOG_SCHEMA)
    tls.keep_log(spark, rows(1, 2, 5000), log, 0)
    seen = tls.keep_log(spark, rows(1), log, 1)
    assert sorted(r.run_id for r in seen.collect()) == [1, 1]
    assert all("run_group=0" in f for f in seen.inputFiles()) and tls.keep_log(spark, rows(1).where("false"), log, 2) is None
