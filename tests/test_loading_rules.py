"""Loader rules on small hand-made case files, including the awkward lines."""

from pyspark.sql import functions as F

from casetrace.operators import records as R
from casetrace.plans.loading import write_staging

HEADER = "﻿" + ";".join(f"h{i}" for i in range(1, 24)) + "\r"


def _line(**fields):
    values = [""] * 23
    for position, value in fields.items():
        values[int(position[1:]) - 1] = value
    return ";".join(values)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_edge_records(spark):
    # Made-up records for the test: names and addresses are invented.
    rows = [
        ("casos_20200101_a.csv", 1, HEADER),
        ("casos_20200101_a.csv", 2, _line(f1="Ana", f2="Paz", f20="7.5", f23="4") + "\r"),
        ("casos_20200101_a.csv", 3, _line(f1="Ben", f20="-2.5")),
        ("casos_20200101_a.csv", 4, _line(f1="Cal", f20="alta")),
        ("casos_20200101_a.csv", 5, _line(f1="Dia", f3="x" * 201)),
        ("casos_20200101_a.csv", 6, _line(f1="Eva", f3="x" * 200, f23="N/A")),
        ("casos_20200101_a.csv", 7, ";" * 22),
        ("casos_20200101_a.csv", 8, ""),
        ("casos_20200101_a.csv", 9, "Fay;Oro"),
        ("casos_20200101_a.csv", 10, _line(f1="Gus") + ";extra;fields"),
        ("casos_20200101_a.csv", 11, _line(f1="  ")),
        ("casos_20200101_a.csv", 12, _line(f20="7,5", f1="y" * 101)),
    ]
    classified = R.classify_records(_lines(spark, rows))
    got = {r.line_no: (r.reject_column, r.reject_reason, r.discarded) for r in classified.collect()}
    assert got[1] == ("general_effectiveness", "not_integer", False)
    assert got[2] == (None, None, False)
    assert got[3] == (None, None, False)
    assert got[4] == ("general_effectiveness", "not_integer", False)
    assert got[5] == ("victim_address", "too_long", False)
    assert got[6] == ("effectiveness", "not_integer", False)
    assert got[7] == (None, None, True)
    assert got[8] == (None, None, True)
    assert got[9] == (None, None, False)
    assert got[10] == (None, None, False)
    assert got[11] == (None, None, False)
    # Field 1 is too long and comes first; field 20 fails later.
    assert got[12] == ("victim_first_name", "too_long", False)
    staged = {r.line_no: r for r in R.stage_case_lines(_lines(spark, rows)).collect()}
    assert staged[2].general_effectiveness == 8 and staged[2].effectiveness == 4
    assert staged[2].victim_last_name == "Paz"
    assert staged[3].general_effectiveness == -3
    assert staged[9].victim_last_name == "Oro" and staged[9].effectiveness is None
    assert staged[11].victim_first_name == "  "
    assert set(staged) == {2, 3, 9, 10, 11}


def test_split_fields_counts_pieces(spark):
    rows = [("f.csv", 1, ""), ("f.csv", 2, "a;;b;"), ("f.csv", 3, ";" * 25 + "\r")]
    got = {r.line_no: r for r in R.split_fields(_lines(spark, rows)).collect()}
    assert got[1].field_count == 1 and got[1].fields == [None] * 23
    assert got[2].field_count == 4 and got[2].fields[:4] == ["a", None, "b", None]
    assert got[3].field_count == 26 and len(got[3].fields) == 23


def test_error_budget_is_per_file(spark):
    # Made-up records for the test: 50 or 51 rejects per file plus one good line.
    bad = _line(f1="Zoe", f23="bad")
    good = _line(f1="Ana", f2="Paz")
    rows = [("casos_20200101_ok.csv", i, bad) for i in range(1, 51)]
    rows += [("casos_20200101_ok.csv", 51, good)]
    rows += [("casos_20200102_over.csv", i, bad) for i in range(1, 52)]
    rows += [("casos_20200102_over.csv", 52, good)]
    lines = _lines(spark, rows)
    summary = {r.file_name: r for r in R.file_load_summary(R.classify_records(lines)).collect()}
    ok, over = summary["casos_20200101_ok.csv"], summary["casos_20200102_over.csv"]
    assert (ok.rejected, ok.loaded, ok.over_budget) == (50, 1, False)
    assert (over.rejected, over.loaded, over.over_budget) == (51, 0, True)
    staged = R.stage_case_lines(lines).collect()
    assert [r.file_name for r in staged] == ["casos_20200101_ok.csv"]


def test_write_staging_refuses_existing_table(spark, tmp_path):
    # Made-up file for the test: a header, one record and one empty record.
    rows = [("casos_20200101_a.csv", 1, HEADER), ("casos_20200101_a.csv", 2, _line(f1="Ana")),
            ("casos_20200101_a.csv", 3, ";" * 22)]
    target = str(tmp_path / "load")
    result = write_staging(_lines(spark, rows), target)
    assert spark.read.parquet(result.staging).count() == 1
    assert spark.read.parquet(result.rejected).count() == 1
    assert spark.read.parquet(result.discarded).count() == 1
    summary = spark.read.parquet(result.summary).collect()[0]
    assert (summary.lines_read, summary.loaded, summary.rejected, summary.discarded) == (3, 1, 1, 1)
    try:
        write_staging(_lines(spark, rows), target)
    except FileExistsError:
        pass
    else:
        raise AssertionError("a second load into the same staging table must fail")


def test_dates_parse_with_and_without_padding(spark):
    from casetrace.functions import is_case_date, parse_case_date

    df = spark.createDataFrame(
        [("5/3/2020 7:09",), ("05/03/2020 07:09",), ("05/03/2020",), ("31/02/2020 01:00",), ("5/3/20",), ("05/03/2020 24:00",)],
        "v string",
    )
    got = df.select("v", parse_case_date(F.col("v"), strict=False).alias("t"), is_case_date(F.col("v")).alias("ok")).collect()
    values = {r.v: (r.t, r.ok) for r in got}
    assert values["5/3/2020 7:09"][0] == values["05/03/2020 07:09"][0]
    assert str(values["05/03/2020"][0]) == "2020-03-05 00:00:00"
    assert values["31/02/2020 01:00"] == (None, False)
    assert values["5/3/20"] == (None, False)
    assert values["05/03/2020 24:00"] == (None, False)


def test_raw_files_become_numbered_lines(spark, tmp_path):
    from casetrace.sources.case_files import read_delimited_files

    # Made-up file contents: a BOM header, CRLF line ends and a last line without an end.
    (tmp_path / "casos_20200101_a.csv").write_bytes("﻿h1;h2\r\nAna;Paz\r\n;;\r\nBen;Rio".encode("utf-8"))
    (tmp_path / "casos_20200102_b.csv").write_bytes("h1;h2\nCal;Sol\n".encode("utf-8"))
    lines = read_delimited_files(spark, str(tmp_path))
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("casos_20200101_a.csv", 1, "h1;h2\r"),
        ("casos_20200101_a.csv", 2, "Ana;Paz\r"),
        ("casos_20200101_a.csv", 3, ";;\r"),
        ("casos_20200101_a.csv", 4, "Ben;Rio"),
        ("casos_20200102_b.csv", 1, "h1;h2"),
        ("casos_20200102_b.csv", 2, "Cal;Sol"),
    ]
    staged = R.stage_case_lines(lines).collect()
    # These two-field headers have no integer field that could fail, so they load.
    assert sorted(r.victim_first_name for r in staged) == ["Ana", "Ben", "Cal", "h1", "h1"]


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path):
    from casetrace.sources.case_files import read_delimited_files

    name = "casos 20200101 é%20+1.csv"
    (tmp_path / name).write_text("".join(f"{i};{'x' * (i % 90)}\n" for i in range(1, 3001)))
    settings = {"spark.sql.files.maxPartitionBytes": "9000", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = read_delimited_files(spark, str(tmp_path)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(rows) == 3000 and {r.file_name for r in rows} == {name}
    assert all(r.line.split(";")[0] == str(r.line_no) for r in rows)


def test_numbering_lines_shuffles_no_text(spark, tmp_path, monkeypatch):
    from casetrace.sources import case_files

    for name in ("a", "b"):
        (tmp_path / name).write_text("1\n2\n3\n")
    lines = case_files.read_delimited_files(spark, str(tmp_path))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    # with too many splits to send, an ordinary join gives the same numbers
    monkeypatch.setattr(case_files, "MOST_SPLITS_SENT", 0)
    joined = case_files.read_delimited_files(spark, str(tmp_path))
    expected = [(name, i, str(i)) for name in ("a", "b") for i in (1, 2, 3)]
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, joined.collect())) == expected
