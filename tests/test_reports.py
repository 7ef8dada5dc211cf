"""Report parameters, integer fields and reports read back."""

from __future__ import annotations

import pytest
from comparisons import spark_rows
from pyspark.sql import functions as F

from linkstats.__main__ import main
from linkstats.functions.columns import is_bare_int32, is_integer_text
from linkstats.plans import reports

PROFILES = "id BIGINT, name STRING, nationality STRING, country_code INT, hobby STRING"
ACCESSES = "access_id STRING, by_who BIGINT, what_page BIGINT, access_type STRING, access_time BIGINT"
PEOPLE = [(1, "Ann", "French    ", 33, "chess"), (2, "Bo", "British   ", 44, None), (3, "Cy", "French    ", 33, "tea")]
VISITS = [("1", 7, 1, "1", 100), ("2", 7, 1, "1", 90_000), ("3", 8, 2, "1", 400_000), ("4", 9, 1, "1", 500_000)]


@pytest.fixture
def inputs(spark):
    return {"profiles": spark.createDataFrame(PEOPLE, PROFILES), "access_log": spark.createDataFrame(VISITS, ACCESSES)}


@pytest.mark.parametrize(
    ("report", "options", "expected"),
    [
        ("british_users", {"nationality": "French    "}, {("French    ", "Ann, chess"), ("French    ", "Cy, tea")}),
        ("top_pages", {"k": 1}, {("1", "Ann from French    ")}),
        ("top_profiles", {"k": 1}, {("1", "Ann from French     has 3 accesses")}),
        ("inactive_users", {"now": 522_000, "days": 1}, {("7", "5.0 days since last access."), ("8", "1.41 days since last access.")}),
    ],
)
def test_reports_take_their_parameters(spark, tmp_path, inputs, report, options, expected):
    assert set(spark_rows(reports.run_report(spark, report, str(tmp_path / "out"), inputs, **options))) == expected


def test_command_line_passes_parameters_and_names_missing_inputs(spark, tmp_path, inputs):
    profiles, out = str(tmp_path / "profiles"), str(tmp_path / "out")
    inputs["profiles"].write.parquet(profiles)
    main(["report", "british_users", "--profiles", profiles, "--nationality", "British   ", "--out", out])
    assert spark_rows(reports.read_report(spark, out)) == [("British   ", "Bo, ")]
    with pytest.raises(SystemExit, match="has no --k"):
        main(["report", "british_users", "--profiles", profiles, "--k", "3", "--out", f"{out}-2"])
    with pytest.raises(SystemExit, match="needs --friendships --access-log"):
        main(["all-tasks", "--profiles", profiles, "--out", f"{out}-3"])


def test_carriage_returns_survive_and_unsafe_rows_are_named(spark, tmp_path):
    rows = lambda *pairs: spark.createDataFrame(pairs, "key STRING, value STRING")
    reports.write_report(rows(("a\rb", "c\rd\te")), str(tmp_path / "safe"))
    assert spark_rows(reports.read_report(spark, str(tmp_path / "safe"))) == [("a\rb", "c\rd\te")]
    for i, pair in enumerate((("odd\tkey", "x"), ("odd\nkey", "x"), ("key", "odd\nvalue"))):
        with pytest.raises(Exception, match="cannot hold this row: (odd|key)"):
            reports.write_report(rows(pair), str(tmp_path / f"unsafe-{i}"))


def test_integers_end_with_their_last_digit_or_space(spark):
    texts = ["12", " 12 ", "12\r", "12\n", "12x", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t STRING").select(is_integer_text(F.col("t")), is_bare_int32("t"))
    assert spark_rows(got) == [(True, True), (True, False), *[(False, False)] * 5]
