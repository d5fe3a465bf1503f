"""Operators on small rows built here, checked against brute-force answers.

All sequences, structures, ids and losses below are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rnaspark.functions.arrays import one_hot_tokens, sinusoid_features
from rnaspark.functions.codes import nucleotide_code, pairing_code
from rnaspark.operators import examples as ex
from rnaspark.operators import profiles as prof
from rnaspark.operators import scoring as sc
from rnaspark.operators import stats
from rnaspark.operators import training_log as tl
from rnaspark.operators.ranking import rank_rows

LEADER = 26


def _profile_row(sid, seq, exp="2A3_MaP", sn=1, values=None, width=40):
    row = {"sequence_id": sid, "sequence": seq, "experiment_type": exp, "dataset_name": "lib_01",
           "reads": 10, "signal_to_noise": 1.0, "SN_filter": sn}
    values = values or {}
    for p in range(1, width + 1):
        row[f"reactivity_{p:04d}"] = values.get(p)
        row[f"reactivity_error_{p:04d}"] = 0.1 if p in values else None
    return row


def _profiles(spark, rows, width=40):
    schema = ", ".join(["sequence_id string", "sequence string", "experiment_type string", "dataset_name string",
                        "reads bigint", "signal_to_noise double", "SN_filter int"]
                       + [f"reactivity_{p:04d} float" for p in range(1, width + 1)]
                       + [f"reactivity_error_{p:04d} float" for p in range(1, width + 1)])
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_codes_map_known_symbols_and_null_otherwise(spark):
    df = spark.createDataFrame([(c,) for c in ["A", "C", "U", "G", "T", "N", "a", ""]], "s string")
    got = {r.s: r.code for r in df.select("s", nucleotide_code("s").alias("code")).collect()}
    assert got == {"A": 1, "C": 2, "U": 3, "G": 4, "T": None, "N": None, "a": None, "": None}
    df = spark.createDataFrame([(c,) for c in ".()[]{}<>AaBbx"], "s string")
    got = {r.s: r.code for r in df.select("s", pairing_code("s").alias("code")).collect()}
    assert got == {".": 0, "(": 1, ")": 1, "[": 3, "]": 3, "{": 2, "}": 2, "<": 4, ">": 4,
                   "A": 5, "a": 5, "B": 6, "b": 6, "x": None}


def test_packing_keeps_gaps_in_place(spark):
    seq = "G" * 30
    df = _profiles(spark, [_profile_row("s1", seq, values={27: 0.5, 29: -0.25, 30: 3.0})])
    packed = prof.pack_profiles(df).first().reactivity
    assert len(packed) == 30
    assert packed[26] == 0.5 and packed[27] is None and packed[28] == -0.25 and packed[29] == 3.0


def test_profile_choice_prefers_more_measured_then_greater_vector(spark):
    seq = "A" * 30
    rows = [
        _profile_row("s1", seq, values={27: 0.1}),
        _profile_row("s1", seq, values={27: 0.1, 28: 0.2}),
        _profile_row("s1", seq, values={27: 0.3, 28: 0.1}),
        _profile_row("s1", seq, values={27: 9.0, 28: 9.0}, sn=0),  # fails the quality bar
    ]
    kept = prof.kept_profiles(_profiles(spark, rows)).collect()
    assert len(kept) == 1
    assert kept[0].reactivity[26] == pytest.approx(0.3)


def test_examples_align_tracks_and_clip(spark):
    seq = "A" * 26 + "ACGUN"
    hk = "." * 26 + "(.)["  # one symbol shorter than the sequence
    profiles = _profiles(spark, [_profile_row("s1", seq, values={27: -1.0, 28: 0.5, 30: 2.5})])
    structures = spark.createDataFrame([(seq, hk, "fold_b"), (seq, "." * 31, "fold_c")],
                                       "sequence string, hotknots string, source string")
    out = ex.prepare_examples(profiles, structures).first()
    assert out.length == 5
    assert [(t.nucleotide, t.pairing) for t in out.tokens] == [(1, 1), (2, 0), (4, 1), (3, 3), (None, None)]
    assert out.reactivity[:4] == [0.0, 0.5, None, 2.5]
    residues = ex.residues_from_tables(profiles, structures).orderBy("position").collect()
    assert [r.position for r in residues] == [27, 28, 29, 30, 31]


def test_short_sequences_give_no_example(spark):
    rows = [_profile_row("s20", "A" * 20), _profile_row("s26", "A" * 26), _profile_row("s27", "A" * 27)]
    structures = spark.createDataFrame([("A" * n, "." * n, "fold_a") for n in (20, 26, 27)],
                                       "sequence string, hotknots string, source string")
    out = ex.prepare_examples(_profiles(spark, rows), structures).collect()
    assert [(r.sequence_id, r.length) for r in out] == [("s27", 1)]


def test_one_hot_width_and_slots(spark):
    df = spark.createDataFrame([([Row(nucleotide=4, pairing=6), Row(nucleotide=None, pairing=0)],)],
                               "tokens array<struct<nucleotide:int,pairing:int>>")
    nine = df.select(one_hot_tokens("tokens", 5).alias("f")).first().f
    assert nine[0] == [0, 0, 0, 1, 0, 0, 0, 0, 0]
    assert nine[1] == [0, 0, 0, 0, 1, 0, 0, 0, 0]
    eleven = df.select(one_hot_tokens("tokens", 7).alias("f")).first().f
    assert eleven[0][3] == 1 and eleven[0][10] == 1 and sum(eleven[0]) == 2


def test_one_hot_literal_matches_the_original_comparison(spark):
    codes = [(n, p) for n in (None, 0, 1, 2, 3, 4, 7) for p in (None, 0, 2, 4, 5, 6)]
    df = spark.createDataFrame([([Row(nucleotide=n, pairing=p) for n, p in codes],)],
                               "tokens array<struct<nucleotide:int,pairing:int>>")
    got = df.select(one_hot_tokens("tokens", 5, literal=True).alias("f")).first().f
    for (n, p), row in zip(codes, got):
        # The original: a 1 in base slot i when i == code, for i in 0..3, and in
        # pairing slot i when i == class, for i in 0..4.
        want = [1.0 if i == n else 0.0 for i in range(4)] + [1.0 if i == p else 0.0 for i in range(5)]
        assert row == want, (n, p)
    assert got[codes.index((4, 0))][:4] == [0.0, 0.0, 0.0, 0.0]  # G sets no base slot


def test_shards_literal_leave_the_remainder_out(spark):
    from rnaspark.operators.scoring import shard_of

    for n in (5, 24, 50, 71):
        df = spark.createDataFrame([(i, n) for i in range(n)], "idx bigint, n bigint")
        got = {r.idx: r.shard for r in df.select("idx", shard_of(F.col("idx"), F.col("n"), 24, True)
                                                  .alias("shard")).collect()}
        part = n // 24
        # The original slices rows [part * p, part * (p + 1)) for p in 0..23.
        want = {i: None for i in range(n)}
        for p in range(24):
            for i in range(part * p, part * (p + 1)):
                want[i] = p
        assert got == want, n
        default = [r.shard for r in df.select(shard_of(F.col("idx"), F.col("n"), 24).alias("shard")).collect()]
        assert None not in default and max(default) == min(23, n - 1)


def test_sinusoid_features_match_formula(spark):
    df = spark.createDataFrame([(p,) for p in (1, 27, 206)], "position int")
    for row in df.select("position", sinusoid_features("position", 8).alias("f")).collect():
        q = row.position - 1
        expect = []
        for i in range(4):
            a = q / 10000 ** (2 * i / 8)
            expect += [math.sin(a), math.cos(a)]
        assert row.f == pytest.approx(expect)


def test_rank_rows_matches_a_sort(spark):
    rnd = random.Random(3)
    keys = [("%016x" % rnd.getrandbits(64), rnd.randint(1, 5)) for _ in range(500)]
    df = spark.createDataFrame(keys, "sid string, length int").repartition(7)
    ranked = rank_rows(df, ["length", "sid"], total="n").collect()
    expect = {k: i for i, k in enumerate(sorted(keys, key=lambda x: (x[1], x[0])))}
    assert len(ranked) == 500
    assert all(r.idx == expect[(r.sid, r.length)] and r.n == 500 for r in ranked)
    only = rank_rows(df, ["length", "sid"], only=[0, 499, 900, 499])
    assert sorted(r.idx for r in only.collect()) == [0, 499]


def test_rank_rows_spreads_a_hot_value_with_shared_id_prefixes(spark):
    # A third of the rows share one length and every id shares one prefix.
    keys = [(f"sample_{i:05d}", 120 if i % 3 == 0 else 40 + i % 7) for i in range(900)]
    df = spark.createDataFrame(keys, "sid string, length int")
    ranked = rank_rows(df, ["length", "sid"], slices=6)
    expect = {k: i for i, k in enumerate(sorted(keys, key=lambda x: (x[1], x[0])))}
    assert all(r.idx == expect[(r.sid, r.length)] for r in ranked.collect())
    # The hot length is cut across several range partitions.
    parts = (df.repartitionByRange(6, "length", "sid").where("length = 120")
             .select(F.spark_partition_id().alias("p")).distinct().count())
    assert parts >= 2


def test_rank_rows_over_gaps_and_groups(spark):
    ids = list(range(0, 50)) + list(range(10 ** 9, 10 ** 9 + 50)) + [10 ** 12]
    df = spark.createDataFrame([(i, f"s{i}") for i in ids], "id_min bigint, sequence_id string")
    ranked = rank_rows(df, ["id_min", "sequence_id"]).collect()
    assert sorted((r.idx, r.id_min) for r in ranked) == list(enumerate(sorted(ids)))
    rnd = random.Random(11)
    rows = [(e, "%08x" % rnd.getrandbits(32)) for e in range(3) for _ in range(rnd.randint(1, 60))]
    grouped = spark.createDataFrame(rows, "epoch int, k string")
    got = {(r.epoch, r.k): r.idx for r in rank_rows(grouped, ["k"], partition=["epoch"], total="n", slices=5).collect()}
    for e in range(3):
        mine = sorted(k for ep, k in rows if ep == e)
        assert [got[(e, k)] for k in mine] == list(range(len(mine)))


def test_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(5)
    values = [float(np.float32(rnd.choice([0.0, rnd.random(), rnd.random() * 5]))) for _ in range(997)] + [None]
    df = spark.createDataFrame([("e", v) for v in values], "experiment_type string, reactivity float")
    got = stats.reactivity_quartiles(df).first()
    vals = sorted(v for v in values if v is not None)
    n = len(vals)
    for name, num, den in stats.QUARTILES:
        k = -(-n * num // den)
        assert getattr(got, name) == pytest.approx(vals[k - 1])
    assert got.n == n


def test_overlaps_found_both_ways_and_once(spark):
    rows = [("a", "A" * 10, 0, 9), ("b", "A" * 10, 5, 14), ("c", "A" * 10, 2000, 2009), ("d", "A" * 3, 2009, 2011)]
    df = spark.createDataFrame(rows, "sequence_id string, sequence string, id_min bigint, id_max bigint")
    pairs = sorted((r.sequence_id, r.other_id) for r in sc.overlapping_ranges(df).collect())
    assert pairs == [("a", "b"), ("b", "a"), ("c", "d"), ("d", "c")]
    with pytest.raises(sc.InvalidTestSequences):
        sc.require_valid_test_sequences(df)


def _outputs(spark, rows):
    return spark.createDataFrame(rows, "sequence_id string, experiment_type string, model_id string, shard int, "
                                       "batch bigint, scored_at timestamp_ntz, prediction array<float>")


def test_merge_scores_is_order_free_and_idempotent(spark):
    import datetime as dt
    t0 = dt.datetime(2023, 10, 1, 12)
    test = spark.createDataFrame([("s1", "ACG", 100, 102)], "sequence_id string, sequence string, id_min bigint, id_max bigint")
    old = _outputs(spark, [("s1", "DMS_MaP", "m", 0, 0, t0, [0.1, 0.2, 0.3, 9.0])])
    new = _outputs(spark, [("s1", "DMS_MaP", "m", 0, 0, t0 + dt.timedelta(hours=3), [0.4, 0.5, 0.6, 9.0])])
    a = sc.merge_scores(sc.merge_scores(None, old, test), new, test)
    b = sc.merge_scores(sc.merge_scores(None, new, test), old, test)
    c = sc.merge_scores(a, new, test)
    for df in (a, b, c):
        got = sorted((r.position, r.id, r.prediction) for r in df.collect())
        assert got == [(1, 100, pytest.approx(0.4)), (2, 101, pytest.approx(0.5)), (3, 102, pytest.approx(0.6))]


def test_equally_late_attempts_never_mix_and_empty_sequences_have_no_rows(spark):
    import datetime as dt
    t = dt.datetime(2023, 10, 1, 12)
    test = spark.createDataFrame([("s", "AC", 5, 6), ("e", "", 7, 6)], "sequence_id string, sequence string, id_min bigint, id_max bigint")
    one = _outputs(spark, [("s", "DMS_MaP", "m", 0, 0, t, [0.1, 0.9]), ("e", "DMS_MaP", "m", 0, 0, t, [0.3])])
    two = _outputs(spark, [("s", "DMS_MaP", "m", 0, 0, t, [0.4, 0.2])])
    for first, second in ((one, two), (two, one)):
        merged = sc.merge_scores(sc.merge_scores(None, first, test), second, test)
        assert sorted((r.id, r.prediction) for r in merged.collect()) == [(5, pytest.approx(0.1)), (6, pytest.approx(0.9))]
    assert sc.flatten_predictions(test, one).count() == 2


def test_a_huge_id_range_is_reported(spark):
    df = spark.createDataFrame([("a", "ACG", 0, 10 ** 13), ("b", "ACG", 100, 102), ("c", "ACG", 100, 102), ("d", "AC", 2 * 10 ** 13, 2 * 10 ** 13 + 1)],
                               "sequence_id string, sequence string, id_min bigint, id_max bigint")
    found = sorted((r.sequence_id, r.problem, r.other_id) for r in sc.validate_test_sequences(df).collect())
    assert found == [("a", "length", None), ("a", "overlap", "b"), ("a", "overlap", "c"), ("b", "overlap", "a"), ("b", "overlap", "c"),
                     ("c", "overlap", "a"), ("c", "overlap", "b")]


def test_early_stopping_on_hand_made_losses(spark):
    import datetime as dt
    t = dt.datetime(2023, 10, 1)
    losses = [0.5, 0.4, 0.45, 0.41, 0.39, 0.40, float("nan"), None, 0.38]
    rows = [(1, e, e * 10, "val_loss", v, 2, t + dt.timedelta(minutes=e), t + dt.timedelta(minutes=e))
            for e, v in enumerate(losses)]
    log = spark.createDataFrame(rows, "run_id bigint, epoch int, step bigint, metric string, value double, "
                                      "batch_size int, logged_at timestamp_ntz, received_at timestamp_ntz")
    out = tl.early_stopping(tl.clean_log(log)).first()
    # Improving epochs: 0, 1, 4; epochs 5, 6 (NaN) and 7 (NULL) make three in a row.
    assert (out.stop_epoch, out.last_improved) == (7, 4)


def test_clean_log_keeps_latest_logged_and_counts_replaced(spark):
    import datetime as dt
    t = dt.datetime(2023, 10, 1)
    rows = [(1, 0, 5, "train_loss_step", 0.3, 2, t, t),
            (1, 0, 5, "train_loss_step", 0.3, 2, t, t),  # exact repeat
            (1, 0, 5, "train_loss_step", 0.2, 2, t + dt.timedelta(hours=1), t + dt.timedelta(days=2))]
    log = spark.createDataFrame(rows, "run_id bigint, epoch int, step bigint, metric string, value double, "
                                      "batch_size int, logged_at timestamp_ntz, received_at timestamp_ntz")
    out = tl.clean_run_metrics(log).collect()
    assert len(out) == 1 and out[0].value == 0.2 and out[0].replaced == 1


def test_redone_attempts_match_their_definition(spark):
    """Rows are made up: runs jump between epochs, with equal times and long gaps."""
    import datetime as dt
    import random

    chosen, start, rows = random.Random(5), dt.datetime(2023, 10, 1), []
    for run in range(6):
        at, epoch = 0, 0
        for step in range(120):
            epoch = chosen.choice([epoch] * 8 + [0, 1, 2, 3])
            at += chosen.choice([0, 1, 5, 60, 700, 4000])
            t = start + dt.timedelta(seconds=at)
            rows.append((run, epoch, step, chosen.choice(["train_loss_step", "val_loss"]), float(step), 2, t, t))
    log = spark.createDataFrame(rows, "run_id bigint, epoch int, step bigint, metric string, value double, "
                                      "batch_size int, logged_at timestamp_ntz, received_at timestamp_ntz")
    found = {(r.run_id, r.step) for r in tl.last_attempts(tl.clean_log(log), log).collect()}

    def redone(row):
        again = max(x[6] for x in rows if x[0] == row[0] and x[1] == row[1] and x[3] == row[3])
        return any(x[0] == row[0] and x[1] != row[1] and row[6] < x[6] < again for x in rows)

    assert found == {(r[0], r[2]) for r in rows if not redone(r)}
    assert 0 < len(found) < len(rows)


def test_model_inference_matches_numpy(spark):
    from rnaspark.operators import inference as inf

    rows = [("s1", "AGCUNP", 10, 15), ("s2", "GG", 16, 17), ("s3", "C" * 9, 30, 38)]
    test = spark.createDataFrame(rows, "sequence_id string, sequence string, id_min bigint, id_max bigint")
    out = {r.id: r for r in inf.score_sequences(test, inf.default_model, batch_size=2).collect()}
    w = np.asarray(inf.DEFAULT_WEIGHT, dtype=np.float32)
    b = np.asarray(inf.DEFAULT_BIAS, dtype=np.float32)
    enc = {"A": (1, 0), "G": (1, 0), "P": (1, 0), "C": (0, 1), "U": (0, 1), "Y": (0, 1)}
    assert len(out) == 6 + 2 + 9
    for sid, seq, lo, hi in rows:
        for i, ch in enumerate(seq):
            y = np.asarray(enc.get(ch, (0, 0)), dtype=np.float32) @ w + b
            r = out[lo + i]
            assert r.reactivity_DMS_MaP == pytest.approx(float(y[0])) and r.reactivity_2A3_MaP == pytest.approx(float(y[1]))


def test_literal_parse_shifts_tracks_as_originally_written(spark):
    seq = "C" * 25 + "GAUCA"  # 30 bases: base 26 is G
    hk = "(" + "." * 29
    profiles = _profiles(spark, [_profile_row("s1", seq, sn=0, values={27: -0.5, 29: 0.25})])
    structures = spark.createDataFrame([(seq, hk, "fold_a"), (seq, hk, "fold_a")],
                                       "sequence string, hotknots string, source string")
    rows = ex.parse_residues_literal(profiles, structures).where("position = 1").collect()
    # Fanned out by the repeated structure row; the failing profile is kept.
    assert len(rows) == 2
    r = rows[0]
    # Slot 1 pairs base 26, the first non-NULL reactivity after column 26 and structure symbol 1.
    assert (r.nucleotide, r.pairing, r.reactivity) == (4, 1, 0.0)
    slot2 = ex.parse_residues_literal(profiles, structures).where("position = 2").first()
    assert slot2.reactivity == 0.25  # the NULL at column 28 was compacted away
    total = ex.parse_residues_literal(profiles, structures).where("position <= 30").count()
    assert total == 2 * 30  # the zip runs to the uncut structure


def test_literal_examples_compact_nulls_and_keep_one_null_for_an_empty_row(spark):
    seq = "C" * 25 + "GAUCA"
    hk = "." * 30
    profiles = _profiles(spark, [
        _profile_row("gap", seq, values={27: 0.5, 29: -1.0, 30: 0.125}),
        _profile_row("empty", seq, values={3: 0.7}),  # nothing measured after column 26
    ])
    structures = spark.createDataFrame([(seq, hk, "fold_a")], "sequence string, hotknots string, source string")
    out = {r.sequence_id: r for r in ex.prepare_examples_literal(profiles, structures).collect()}
    # Values after the NULL at column 28 move left; negatives clip to 0.
    assert out["gap"].reactivity == [0.5, 0.0, 0.125]
    # The original text join left one empty string, which cast to one NULL
    # (then dropped from the reactivity list).
    assert out["empty"].reactivity == []
    assert out["gap"].length == out["empty"].length == 30
    residues = ex.parse_residues_literal(profiles, structures).where("sequence_id = 'empty'")
    assert residues.where("position = 1").first().reactivity is None
    assert residues.where("reactivity IS NOT NULL").count() == 0


def _rows_made(plan, node: str) -> int:
    """Rows put out by all operators called ``node`` in the plan of a query that has run."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _rows_made(plan.executedPlan(), node)
    if kind.endswith("QueryStageExec"):
        return _rows_made(plan.plan(), node)
    rows = plan.metrics().apply("numOutputRows").value() if plan.nodeName() == node else 0
    return rows + sum(_rows_made(plan.children().apply(i), node) for i in range(plan.children().size()))


def test_literal_join_copies_no_structure_of_a_rare_sequence(spark):
    # Sequences are made up for the test.
    sequences = ["C" * 25 + "GAUCA" + "G" * i for i in range(20)]
    profiles = _profiles(spark, [_profile_row(f"s{i}", s, values={27: 0.5}) for i, s in enumerate(sequences)])
    structures = spark.createDataFrame([(s, "." * len(s), "fold_a") for s in sequences],
                                       "sequence string, hotknots string, source string")
    for rows in (ex.literal_joined(profiles, structures), ex.prepare_examples_literal(profiles, structures)):
        assert len(rows.collect()) == 20
        assert _rows_made(rows._jdf.queryExecution().executedPlan(), "Generate") == 20


def test_literal_examples_never_broadcast_the_measurements(spark):
    # Sequences are made up for the test.
    sequences = ["C" * 25 + "GAUCA" + "G" * i for i in range(20)]
    profiles = _profiles(spark, [_profile_row(f"s{i}", s, values={27: 0.5}) for i, s in enumerate(sequences)])
    structures = spark.createDataFrame([(s, "." * len(s), "fold_a") for s in sequences],
                                       "sequence string, hotknots string, source string")
    for job in (ex.prepare_examples_literal, ex.parse_residues_literal):
        rows = job(profiles, structures)
        assert {r.sequence_id for r in rows.collect()} == {f"s{i}" for i in range(20)}
        ran = rows._jdf.queryExecution().executedPlan().executedPlan().toString()
        assert "SortMergeJoin [_full_sequence" in ran


def test_hot_key_join_spreads_only_hot_keys_and_equals_a_plain_join(spark):
    from rnaspark.operators.joins import hot_key_join

    big = spark.createDataFrame([("hot", i) for i in range(50)] + [("rare", 50), ("lost", 51), (None, 52)], "k string, v int")
    other = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("rare", "c"), ("rare", "c"), ("unused", "d"), (None, "e")],
                                  "k string, w string")
    joined = hot_key_join(big, other, ["k"], salts=4, hot_rows=10)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, big.join(other, "k").collect()))
    made = _rows_made(joined._jdf.queryExecution().executedPlan(), "Generate")
    assert made in (2 * 4 + 3, 2 * 4 + 4)  # a null key may be dropped before


def test_wide_array_quotes_names_and_fills_gaps(spark):
    from rnaspark.functions.arrays import wide_array

    # Column names with a space and a backtick are made up for the test.
    df = spark.createDataFrame([(1.5, None, 3.0)], "`a b` double, `c``d` double, e double")
    row = df.select(wide_array(["a b", None, "c`d", "e"], "float").alias("v"),
                    wide_array(["a b", "e"], None).alias("w")).first()
    assert row.v == [1.5, None, None, 3.0]
    assert row.w == [1.5, 3.0]
    assert df.select(wide_array([], "float").alias("z")).first().z == []
