import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewarden.operators.dedup import latest_per_key
from tablewarden.operators.edits import DuplicateChangeError, edit_rows, latest_changes, merge_changes


def test_edit_sets_null_ignores_unknown_keys_and_keeps_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    changes = spark.createDataFrame([(1, None), (3, "c"), (9, "z")], "k int, v string")
    got = dict(map(tuple, edit_rows(df, changes, ["k"], ["v"]).collect()))
    assert got == {1: None, 2: "b", 3: "c"}


def test_two_changes_for_one_key_are_an_error(spark):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    changes = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(DuplicateChangeError):
        edit_rows(df, changes, ["k"], ["v"])


def test_latest_per_key_breaks_ties_by_the_next_order_column(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, t, 5, "old"), (1, t, 7, "new"), (2, t, 1, "only")], "k int, at timestamp_ntz, seq int, v string")
    got = dict((r.k, r.v) for r in latest_per_key(df, ["k"], ["at", "seq"]).collect())
    assert got == {1: "new", 2: "only"}


def test_merge_applies_latest_change_per_key(spark):
    t = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame([(1, "a", "keep"), (2, "b", "keep"), (3, "c", "keep")], "k int, v string, other string")
    changes = spark.createDataFrame(
        [
            (1, "u", None, t, 1), (1, "u", "late", t + dt.timedelta(1), 2),  # update, latest wins
            (2, "d", None, t, 3),  # delete
            (4, "i", "new", t, 4), (4, "i", "new", t, 4),  # insert, repeated exactly
            (5, "d", None, t, 5),  # delete of an unknown key
        ],
        "k int, op string, v string, changed_at timestamp_ntz, seq int",
    )
    latest = latest_changes(changes, "k", ["changed_at", "seq"])
    merged = merge_changes(target, latest, "k", ["v"], upsert_ops=["U", "I"], delete_ops=["D"],
                           on_insert={"other": F.lit("inserted")})
    assert sorted(map(tuple, merged.collect())) == [(1, "late", "keep"), (3, "c", "keep"), (4, "new", "inserted")]
