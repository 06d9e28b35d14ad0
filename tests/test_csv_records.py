"""Numbered CSV records: the same however Spark splits the files."""

import csv
import random
import re

import pytest

from tests.compare import assert_same_rows
from voltsurvey.plans.codebook import CLEAN_CODEBOOK_SQL, CLEAN_COLUMNS, DEFINITION_LINES_SQL, clean_codebook, definition_lines, read_definition_sheets
from voltsurvey.sources.csv_readers import read_census_csv, read_csv_by_name, read_survey_csv, survey_table_catalog
from voltsurvey.sources.records import numbered_records
from voltsurvey.sources.tables import CENSUS_HOUSEHOLDS


@pytest.fixture(params=["300", "128m"])
def split_size(spark, request):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield request.param
    for key, value in old.items():
        spark.conf.set(key, value)


def test_records_keep_their_numbers(spark, tmp_path, split_size):
    rng, want = random.Random(4), []
    # Fields made up for the test: quotation marks, line breaks and empty ones.
    fields = ["", "a", 'say "x"', "two\nlines", "\n\n", "é, ü", '"', "carriage\r\nreturn", "long " * 30, "N/A"]
    for name in ("one.csv", "two words.csv", "empty.csv"):
        with open(tmp_path / name, "w", newline="") as f:
            writer = csv.writer(f, lineterminator="\r\n" if name == "one.csv" else "\n")
            for k in range(0 if name == "empty.csv" else 60):
                row = [rng.choice(fields) for _ in range(3)] + ["end"]
                writer.writerow(row)
                want.append((name, k, row))
    (tmp_path / "notes.txt").write_text("not a table")
    got = [(r.file.rsplit("/", 1)[1].replace("%20", " "), r.record, next(csv.reader(r.text.splitlines(keepends=True)))) for r in numbered_records(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(want)


def test_lines_are_not_sorted(spark, tmp_path):
    """A split's lines are counted as they are read: a sort would hold them all in one task."""
    (tmp_path / "a.csv").write_text('id,comments\n1,"two\nlines"\n2,plain\n')
    records = numbered_records(spark, str(tmp_path))
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and not re.search(r"Sort \[[^\]]*\bline#", plan)
    assert sorted((r.record, r.text) for r in records.collect()) == [(0, "id,comments"), (1, '1,"two\nlines"'), (2, "2,plain")]


@pytest.mark.parametrize("comment,scans", [("plain", 1), ('say ""x""', 1), ("two\nlines", 2)])
def test_lines_are_read_once_if_no_record_has_line_breaks(spark, tmp_path, comment, scans):
    (tmp_path / "a.csv").write_text(f'id,comments\n1,"{comment}"\n2,\n')
    records = numbered_records(spark, str(tmp_path))
    relations = re.findall(r"Relation \[(.*?)\]", records._jdf.queryExecution().optimizedPlan().toString())
    assert sum("text#" in columns for columns in relations) == scans
    assert sorted((r.record, r.text) for r in records.collect()) == [(0, "id,comments"), (1, f'1,"{comment}"'), (2, "2,")]


def write_sheets(duck, folder):
    """The codebook lines as one CSV file per sheet, with Python's own writer."""
    for (sheet,) in duck.sql("SELECT DISTINCT sheet_name FROM codebook_rows").fetchall():
        with open(folder / f"{sheet}.csv", "w", newline="") as f:
            writer = csv.writer(f, lineterminator="\n")
            writer.writerow(["var_name", "var_label", "value", "value_label"])
            writer.writerows(duck.execute("SELECT var_name, var_label, value, value_label FROM codebook_rows WHERE sheet_name = ? ORDER BY row_no", [sheet]).fetchall())


def test_definition_sheets(spark, duck, tmp_path, split_size):
    write_sheets(duck, tmp_path)
    rows = read_definition_sheets(spark, str(tmp_path))
    assert_same_rows(definition_lines(rows), duck, DEFINITION_LINES_SQL)
    assert_same_rows(clean_codebook(rows).select(CLEAN_COLUMNS), duck, CLEAN_CODEBOOK_SQL)


def test_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\ufeffST, PUMA,WGTP\r\n06,00101,12\r\n06,,\r\n')
    (tmp_path / "b.csv").write_text('wgtp,EXTRA,"PUMA"\n7,x,01307\n')
    (tmp_path / "c.csv").write_text("PUMA,ST,WGTP\n")
    (tmp_path / "d.csv").write_text("")
    df = read_csv_by_name(spark, [str(tmp_path / f"{n}.csv") for n in "abcd"], "PUMA string, ST string, WGTP int")
    assert df.columns == ["PUMA", "ST", "WGTP"]
    assert sorted(map(tuple, df.collect()), key=str) == [("00101", "06", 12), ("01307", None, 7), (None, "06", None)]
    assert read_csv_by_name(spark, [], "PUMA string").count() == 0


def test_census_files(spark, tables, duck, tmp_path):
    duck.execute(f"COPY (SELECT * FROM census_households WHERE NP % 2 = 0) TO '{tmp_path}/psam_husa.csv' (HEADER)")
    turned = ", ".join(reversed(CENSUS_HOUSEHOLDS.fieldNames()))
    duck.execute(f"COPY (SELECT 'x' AS NEWCOL, {turned} FROM census_households WHERE NP % 2 = 1) TO '{tmp_path}/psam_husb.csv' (HEADER)")
    (tmp_path / "psam_pusa.csv").write_text("RT,SERIALNO\nP,1\n")
    assert_same_rows(read_census_csv(spark, str(tmp_path)), duck, "SELECT * FROM census_households")


@pytest.mark.parametrize("large", [1000, 128 << 20])
def test_survey_files_with_line_breaks(spark, tmp_path, split_size, large, monkeypatch):
    """Read by many tasks, whether a table is one file or a folder of parts."""
    monkeypatch.setattr("voltsurvey.sources.csv_readers.LARGE_FILE", large)
    # Comments made up for the test.
    rows = [(k, None if k % 7 == 0 else k / 2, ["two\nlines, both kept", 'say "x"', None, "plain"][k % 4]) for k in range(200)]
    (tmp_path / "a" / "survey_res_person.csv").mkdir(parents=True)
    for name, part in (("survey_res_main.csv", rows), ("a/survey_res_person.csv/part-0.csv", rows[:90]), ("a/survey_res_person.csv/part-1.csv", rows[90:])):
        with open(tmp_path / name, "w", newline="") as f:
            writer = csv.writer(f, lineterminator="\n")
            writer.writerow(["id", " share", "comments"])
            writer.writerows([[" " if v is None else v for v in row] for row in part])
    tables = survey_table_catalog(spark, str(tmp_path))
    assert sorted(tables) == ["main", "person"]
    for df in tables.values():
        assert df.dtypes == [("id", "int"), ("share", "double"), ("comments", "string")]
        assert sorted(map(tuple, df.collect())) == rows
    tasks = read_survey_csv(spark, str(tmp_path / "survey_res_main.csv"), multiline=True).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert (split_size, large) != ("300", 1000) or max(tasks) < 200
