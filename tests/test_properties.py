"""Randomized checks of the ordered-sequence and merge operators against plain Python models."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewarden.operators.edits import latest_changes, merge_changes
from tablewarden.operators.ordered import sequence_within_key

keys = st.one_of(st.none(), st.integers(0, 3))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(keys, st.integers(0, 10**6)), min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])),
       st.integers(1, 7))
def test_sequence_matches_a_sorted_model(spark, rows, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        df = spark.createDataFrame(rows, "k int, t bigint")
        got = {(r.k, r.t): (r._pos, r._rows, r._lag_t, r._lead_t)
               for r in sequence_within_key(df, ["k"], ["t"], lag=["t"], lead=["t"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    groups = {}
    for k, t in rows:
        groups.setdefault(k, []).append(t)
    expected = {}
    for k, ts in groups.items():
        ts.sort()
        for i, t in enumerate(ts):
            expected[(k, t)] = (i + 1, len(ts), ts[i - 1] if i else None, ts[i + 1] if i + 1 < len(ts) else None)
    assert got == expected


T0 = dt.datetime(2024, 1, 1)
ops = st.sampled_from(["I", "U", "D", "u", "x"])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), ops, st.one_of(st.none(), st.text("ab", max_size=2)), st.integers(0, 3)),
                max_size=25))
def test_merge_matches_a_replay_model(spark, feed):
    target = [(k, f"v{k}", "keep") for k in (0, 1, 2)]
    changes = [(k, op, v, T0 + dt.timedelta(hours=h), seq) for seq, (k, op, v, h) in enumerate(feed)]
    tdf = spark.createDataFrame(target, "k int, v string, other string")
    cdf = spark.createDataFrame(changes, "k int, op string, v string, changed_at timestamp_ntz, seq int")
    latest = latest_changes(cdf, "k", ["changed_at", "seq"])
    merged = merge_changes(tdf, latest, "k", ["v"], upsert_ops=["U", "I"], delete_ops=["D"],
                           on_insert={"other": F.lit("new")})
    got = sorted(map(tuple, merged.collect()), key=str)
    state = {k: (v, o) for k, v, o in target}
    last = {}
    for k, op, v, at, seq in changes:
        if k not in last or (at, seq) > last[k][:2]:
            last[k] = (at, seq, op.upper(), v)
    for k, (_, _, op, v) in last.items():
        if op in ("U", "I"):
            state[k] = (v, state[k][1] if k in state else "new")
        elif op == "D":
            state.pop(k, None)
    assert got == sorted(((k, v, o) for k, (v, o) in state.items()), key=str)
