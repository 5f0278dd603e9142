import random
import statistics

import pytest
from pyspark.sql import functions as F

from tablewarden.operators.asof import latest_earlier
from tablewarden.operators.ordered import median_within_key, sequence_within_key


def test_sequence_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(9)
    rows = [(1 if i % 3 else rng.randint(2, 40), i, rng.randint(0, 1)) for i in range(3000)]
    rows += [(None, 5000 + i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, f int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = sequence_within_key(df, ["k"], ["t"], lag=["t"], lead=["t"], running=["f"])
        got = {(r.k, r.t): (r._pos, r._rows, r._lag_t, r._lead_t, r._run_f) for r in out.collect()}
        chunks = df.repartitionByRange("k", "t").rdd.glom().map(lambda p: len({r.k for r in p} & {1})).sum()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert chunks >= 2  # the hot key is really spread over several partitions
    by_key = {}
    for k, t, f in rows:
        by_key.setdefault(k, []).append((t, f))
    expected = {}
    for k, items in by_key.items():
        items.sort()
        run = 0
        for i, (t, f) in enumerate(items):
            run += f
            expected[(k, t)] = (i + 1, len(items), items[i - 1][0] if i else None,
                                items[i + 1][0] if i + 1 < len(items) else None, run)
    assert got == expected


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_every_row_of_a_large_table_is_written(spark, scratch, adaptive):
    n = 250_000
    rows = spark.range(n).select((F.col("id") % 3).alias("k"), F.col("id").alias("t"), F.lit(1).alias("f"), F.concat(F.lit("row "), F.col("id")).alias("name"))
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        sequence_within_key(rows, ["k"], ["t"], lag=["t"], lead=["t"], running=["f"]).write.parquet(f"{scratch}/rows")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    out = spark.read.parquet(f"{scratch}/rows")
    place = F.floor(F.col("t") / 3) + 1
    right = (F.col("_pos") == place) & (F.col("_run_f") == place) & F.col("name").eqNullSafe(F.concat(F.lit("row "), F.col("t")))
    right &= F.col("_lag_t").eqNullSafe(F.when(F.col("t") >= 3, F.col("t") - 3)) & F.col("_lead_t").eqNullSafe(F.when(F.col("t") + 3 < n, F.col("t") + 3))
    assert (out.count(), out.where(right).count()) == (n, n)


def test_the_first_row_of_a_key_is_known_to_all_its_rows(spark):
    rows = [(k if k else None, i, f"{k}-{i}") for k in range(4) for i in range(1, 400 if k == 2 else 4)]
    df = spark.createDataFrame(rows, "k int, i int, name string").repartition(5)
    got = sequence_within_key(df, ["k"], ["i"], first=["name"]).collect()
    assert len(got) == len(rows) and all(r._first_name == f"{r.k or 0}-1" for r in got)


def test_medians_and_latest_earlier_rows_match_brute_force_with_a_hot_key(spark):
    rng = random.Random(4)
    left = [(i, "hot" if i % 5 else rng.choice(["a", "b", None]), rng.choice([None, *range(50)])) for i in range(900)]
    right = sorted({(rng.choice(["hot", "a", None]), rng.randrange(50)) for _ in range(60)}, key=str)
    df = spark.createDataFrame(left, "id int, k string, t int").repartition(6)
    other = spark.createDataFrame([(k, t, f"{k}{t}") for k, t in right], "k string, u int, name string")
    got = {r.id: r.name for r in latest_earlier(df, other, "k", "id", "t", "u").collect()}
    assert got == {i: max(((u, f"{k}{u}") for key, u in right if key == k and k and t is not None and u <= t), default=(0, None))[1] for i, k, t in left}
    medians = {r.k: r.median for r in median_within_key(df, "k", "t", "id").collect()}
    assert medians == {k: statistics.median([t for _, key, t in left if key == k and t is not None]) for k in {k for _, k, _ in left}}
