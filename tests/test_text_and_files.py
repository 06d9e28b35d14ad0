"""Number parsing and file dialects, with expected values written by hand."""

from pyspark.sql import functions as F

from voltsurvey.functions.text import whole_number
from voltsurvey.sources.csv_readers import read_survey_csv
from voltsurvey.sources.sinks import write_tsv_report


def test_only_decimal_numbers_become_whole_numbers(spark):
    texts = {"12": 12, " 7 ": 7, "3.9": 3, "-2": -2, "12d": None, "5f": None, "0x1p3": None, "NaN": None, "Infinity": None, "Miles": None, "": None, "99999999999": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", whole_number(F.col("t")).alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == texts


def test_blank_fields_are_missing(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,size,note\n1, ,"a, b"\n2, 3 , \n')
    rows = read_survey_csv(spark, str(tmp_path / "a.csv")).collect()
    assert [tuple(r) for r in rows] == [(1, None, "a, b"), (2, 3, None)]


def test_reports_keep_spaces(spark, tmp_path):
    write_tsv_report(spark.createDataFrame([(" lead ", None)], "a string, b string"), f"{tmp_path}/r")
    (part,) = (tmp_path / "r").glob("part-*.csv")
    assert part.read_text() == "a\tb\n lead \tNA\n"
