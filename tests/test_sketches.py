import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tablewarden.operators.sketches import heavy_hitters, sampled_missing_rates
from tablewarden.plans import profiles
from tablewarden.plans.common import read
from tests.conftest import DATA


def test_heavy_hitters_are_exact_on_skewed_keys(spark):
    rng = random.Random(3)
    # One key holds about a third of the rows; the rest follow a long tail.  2**60 + 1 has no exact double.
    keys = [2**60 + 1] * 3000 + [rng.randint(2, 60) for _ in range(4000)] + [rng.randint(61, 3000) for _ in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)] * 50, "k bigint").repartition(6)
    got = [(r.k, r.n) for r in heavy_hitters(df, "k", 5).collect()]
    assert got == sorted(Counter(keys).items(), key=lambda x: (-x[1], x[0]))[:5]


def test_heavy_contracts_are_the_exact_top_on_real_receipts(spark):
    root = f"{DATA}/sf0.01"
    got = {r.contract_id: r.receipts for r in profiles.receipt_heavy_contracts_approx(spark, root).collect()}
    exact = (read(spark, root, "receipt_base").where(F.col("contract_id").isNotNull())
             .groupBy("contract_id").count().orderBy(F.col("count").desc()).collect())
    n = sum(r["count"] for r in exact)
    true = {r.contract_id: r["count"] for r in exact}
    assert len(got) == 20
    for k, est in got.items():
        assert abs(true[k] - est) <= 0.001 * n
    twentieth = exact[19]["count"]
    for r in exact:
        if r["count"] > twentieth + 0.002 * n:
            assert r.contract_id in got


def test_distinct_contract_estimates_within_five_percent(spark):
    root = f"{DATA}/sf0.01"
    est = {r.load_month: r.contracts for r in profiles.receipt_contracts_distinct_approx(spark, root).collect()}
    exact = read(spark, root, "receipt_base").groupBy(F.trunc(F.to_date("loaded_at"), "month").alias("m")).agg(
        F.count_distinct("contract_id").alias("n")).collect()
    for r in exact:
        assert abs(est[r.m] - r.n) <= 0.05 * r.n


def test_quantiles_are_group_values_within_one_percent_of_rank(spark):
    root = f"{DATA}/sf0.01"
    got = profiles.budget_profit_quantiles_approx(spark, root).collect()
    values = {}
    for r in read(spark, root, "receipt_base").select("currency", "budget_profit").collect():
        if r.budget_profit is not None and not math.isnan(r.budget_profit):
            values.setdefault(r.currency, []).append(r.budget_profit)
    for row in got:
        vals = sorted(values[row.currency])
        assert row.n == len(vals)
        for name, q in profiles.QUANTILES:
            target = math.ceil(q * len(vals))
            v = getattr(row, name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(vals) + 1


def test_sampled_missing_rates_are_close_on_a_large_table(spark):
    n = 400_000
    df = spark.range(n).select(
        F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id")).alias("a"),
        F.when(F.col("id") % 2 == 0, F.lit("")).otherwise(F.lit("x")).alias("t"),
    )
    got = {r.column_name: r for r in sampled_missing_rates(df, 0.01, seed=11).collect()}
    assert abs(got["a"].missing_rate - 0.2) < 0.01 and abs(got["t"].missing_rate - 0.5) < 0.02
    assert 3000 < got["a"].sampled < 5000


def test_profile_of_missing_blank_and_repeated_values(spark):
    nan = float("nan")
    rows = [(1, "a", 0.0, None), (1, "a", 0.0, None), (None, "", -0.0, None), (None, None, nan, None), (2, " ", nan, None), (2, "\u3000\t", None, None)]
    df = spark.createDataFrame(rows, "`a.b` bigint, t string, d double, none string").repartition(3)

    def counts(of):
        return {r.column_name: tuple(r)[2:] for r in profiles.column_profile("odd", of).collect()}

    assert counts(df) == {"a.b": (6, 2, 0, 0, 2), "t": (6, 2, 2, 0, 3), "d": (6, 1, 0, 2, 2), "none": (6, 6, 0, 0, 0)}
    assert counts(df.where("false")) == dict.fromkeys(df.columns, (0, 0, 0, 0, 0))
