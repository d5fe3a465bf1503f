"""CSV exports with other column orders and widths, and lines that fit no header."""

from __future__ import annotations

import pytest

from rnaspark.plans import preparation
from rnaspark.sources.csv_files import read_by_name
from rnaspark.sources.profiles import split_profiles_csv
from rnaspark.sources.structures import read_structure_csvs, split_structure_csvs
from rnaspark.sources.test_sequences import read_test_sequences

FIRST = 'sequence_id,sequence,experiment_type,reactivity_0001,reactivity_0002\na,AC, DMS_MaP,0.1,0.2\n"b ""x"", y",AC,"",,0.3\n'
OTHER = "reactivity_0003,reactivity_0002,note,sequence,sequence_id\n3,2,n,ACG,c\n1,2,n,ACG\n1,2,n,ACG,d,x\n7,?,n,ACG,e\n"


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "ex ports"
    (folder / "deep er").mkdir(parents=True)
    (folder / "1.csv").write_text(FIRST)
    (folder / "deep er" / "2.csv").write_text(OTHER)
    (folder / "empty.csv").write_text("")
    return str(folder)


def test_values_go_by_column_name(spark, exports):
    rows, unreadable = split_profiles_csv(spark, exports)
    got = {r.sequence_id: (r.experiment_type, r.reactivity_0001, r.reactivity_0002, r.reactivity_0003) for r in rows.collect()}
    assert {k: tuple(v if isinstance(v, str) else v and round(v, 3) for v in row) for k, row in got.items()} == {
        "a": (" DMS_MaP", 0.1, 0.2, None), 'b "x", y': ("", None, 0.3, None), "c": (None, None, 2.0, 3.0)}
    assert {r.damaged_line or r.sequence_id for r in unreadable.collect()} == {"1,2,n,ACG", "1,2,n,ACG,d,x", "e"}
    assert all(r.source_file.endswith("2.csv") for r in unreadable.collect())


def test_measurement_files_are_read_once(spark, exports):
    for rows in split_profiles_csv(spark, exports):
        assert rows.inputFiles() and not any(f.endswith(".csv") for f in rows.inputFiles())


def test_unreadable_rows_keep_their_fields_as_written(spark, tmp_path):
    """Repeated rows stay, and so do gaps and empty texts."""
    (tmp_path / "none").mkdir()
    assert [rows.count() for rows in split_profiles_csv(spark, str(tmp_path / "none"))] == [0, 0]
    # Rows are made up for the test.
    (tmp_path / "p.csv").write_text('sequence_id,a.b,reactivity_0001,SN_filter\n' + ',"",?, 1\n' * 2 + 'a,,,1.0\n' * 2)
    rows, unreadable = split_profiles_csv(spark, str(tmp_path / "p.csv"))
    assert [tuple(r) for r in rows.collect()] == [("a", None, None, 1)] * 2
    assert unreadable.columns == ["sequence_id", "a.b", "reactivity_0001", "SN_filter", "damaged_line", "source_file"]
    assert [tuple(r)[:5] for r in unreadable.collect()] == [(None, "", "?", " 1", None)] * 2


def test_exports_become_one_table(spark, exports, tmp_path):
    out = str(tmp_path / "table")
    rows = {r.sequence_id: r for r in preparation.combine_exports(spark, exports, out).collect()}
    assert set(rows) == {"a", 'b "x", y', "c"} and rows["c"].reactivity == [None, 2.0, 3.0] and rows["c"].reads is None
    damaged = spark.read.parquet(out).where("damaged = 'true'").collect()
    assert len(damaged) == 3 and any("?" in r.damaged_line for r in damaged)


def test_no_files_and_bad_headers(spark, tmp_path):
    (tmp_path / "none").mkdir()
    assert read_by_name(spark, str(tmp_path / "none")).count() == 0
    assert preparation.combine_exports(spark, str(tmp_path / "none"), str(tmp_path / "out")).count() == 0
    (tmp_path / "twice.csv").write_text("a,A\n1,2\n")
    with pytest.raises(ValueError, match="twice"):
        read_by_name(spark, str(tmp_path / "twice.csv"))


def test_structures_and_test_sequences(spark, tmp_path):
    folder = tmp_path / "fold"
    folder.mkdir()
    (folder / "1.csv").write_text("sequence,hotknots\nAC,..\n")
    (folder / "2.csv").write_text("hotknots_mfe,mfe,sequence\n(),-1,GC\n(),-1\n")
    rows, damaged = split_structure_csvs(spark, {"fold_a": str(folder)})
    assert {tuple(r) for r in rows.collect()} == {("AC", "..", "fold_a"), ("GC", "()", "fold_a")}
    assert [r.damaged_line for r in damaged.collect()] == ["(),-1"]
    with pytest.raises(ValueError, match="header"):
        read_structure_csvs(spark, {"fold_a": str(folder)})
    test = tmp_path / "test"
    test.mkdir()
    (test / "1.csv").write_text("id_min,id_max,sequence\n0,1,AC\n")
    (test / "2.csv").write_text("sequence,id_max,id_min,sequence_id\nGGG,4,2,x\n")
    got = read_test_sequences(spark, str(test), "csv").collect()
    assert {tuple(r) for r in got} == {("id_0", "AC", 0, 1), ("x", "GGG", 2, 4)}
