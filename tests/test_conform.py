import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewarden.functions.times import floor_to_second
from tablewarden.operators.conform import conform_runs, conform_text, mark_fitting


def test_width_is_counted_in_bytes_and_nothing_is_trimmed(spark):
    df = spark.createDataFrame([("abc",), ("",), (None,), ("abcd",), ("abc ",), ("ééé",)], "v string")
    accepted, rejected = conform_text(df, {"v": 3})
    assert sorted(accepted.collect(), key=str) == sorted([("abc",), (None,), (None,)], key=str)
    assert sorted(r.v for r in rejected.collect()) == ["abc ", "abcd", "ééé"]
    by_chars, _ = conform_text(df, {"v": 3}, unit="char")
    assert "ééé" in [r.v for r in by_chars.collect()]


def test_a_value_of_exactly_the_width_fits(spark):
    df = spark.createDataFrame([("x" * 1000,), ("x" * 1001,)], "error_notes string")
    assert [r.accepted for r in mark_fitting(df, {"error_notes": 1000}).collect()] == [True, False]


def test_rejected_rows_name_the_offending_column(spark):
    df = spark.createDataFrame([("ok", "toolong")], "a string, b string")
    _, rejected = conform_text(df, {"a": 3, "b": 3})
    assert rejected.first().offending_columns == ["b"]


def test_a_run_is_rejected_whole(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, 0, 500000)
    rows = [("e", t, "x"), ("e", t, "y" * 10), ("f", t, "z")]
    df = spark.createDataFrame(rows, "env string, at timestamp_ntz, note string")
    accepted, rejected = conform_runs(df, {"note": 5}, ["env", "at"], ["at"])
    assert [(r.env, r.at) for r in accepted.collect()] == [("f", dt.datetime(2024, 1, 1))]
    assert rejected.count() == 2


def test_floor_to_second_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 2, 30, 1, 900000),), (dt.datetime(1969, 12, 31, 23, 59, 59, 500000),), (None,)],
            "t timestamp_ntz",
        )
        got = [r.f for r in df.select(floor_to_second("t").alias("f")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 3, 10, 2, 30, 1), dt.datetime(1969, 12, 31, 23, 59, 59), None]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=6)), max_size=12))
def test_accepted_plus_rejected_is_the_input(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    accepted, rejected = conform_text(df, {"v": 4})
    assert accepted.count() + rejected.count() == len(values)
    expected = sum(1 for v in values if v is None or len(v.encode()) <= 4)
    assert accepted.count() == expected
    assert accepted.where(F.col("v") == "").count() == 0
