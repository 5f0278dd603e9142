"""The plans keep hot contracts small before they meet a join."""

import re

import pytest
from pyspark.sql import functions as F

from tablewarden.plans import contracts, learned, profiles, receipts
from tablewarden.plans.common import read


def _plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("build", [
    lambda r, m: receipts.department_month(r, m),
    lambda r, m: receipts.overrun(r, m),
    lambda r, m: contracts.without_receipts(m, r),
], ids=["department_month", "overrun", "without_receipts"])
def test_receipts_are_aggregated_by_contract_below_the_join(spark, small, build):
    lines = _plan(build(read(spark, small, "receipt_base"), read(spark, small, "manage_contract")))
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    below = lines[join + 1:]
    assert any("HashAggregate(keys=[contract_id" in line for line in below)


@pytest.mark.parametrize("build, unread", [
    (lambda r, m: receipts.department_month(r, m), ["remark", "payer_name", "currency"]),
    (lambda r, m: receipts.overrun(r, m), ["remark", "budget_profit", "receipt_date"]),
    (lambda r, m: receipts.currency_mix(r), ["remark", "amount", "receipt_no"]),
], ids=["department_month", "overrun", "currency_mix"])
def test_scans_read_only_the_needed_receipt_columns(spark, small, build, unread):
    lines = _plan(build(read(spark, small, "receipt_base"), read(spark, small, "manage_contract")))
    scan = next(line for line in lines if "FileScan" in line and "receipt_id" in line)
    assert not any(c in scan for c in unread)


def test_duplicate_matching_broadcasts_no_part_of_the_contracts(spark, small):
    keys = learned.matching_keys(read(spark, small, "manage_contract"))
    neighbours = learned.neighbour_pairs(keys)
    for df in (neighbours, learned.candidate_pairs(keys), learned.pair_features(neighbours, keys, keys)):
        joins = [line for line in _plan(df) if "Join" in line]
        # Summaries of chunks have a row for each partition or key.
        assert joins and not [line for line in joins if "BroadcastHashJoin" in line and "_k_chunk" not in line]


def _most_keys(df):
    return max(len(m[1].split(", ")) for line in _plan(df) if (m := re.search(r"Aggregate\(keys=\[(.*?)\], functions", line)))


def test_profile_groups_rows_that_are_as_short_in_wide_tables(spark):
    numbers = spark.range(5).select(*[(F.col("id") % k).alias(f"c{k}") for k in range(1, 13)])
    assert _most_keys(profiles.column_profile("numbers", numbers)) == 2  # a position and a value
    assert [r.distinct_count for r in profiles.column_profile("numbers", numbers).orderBy(F.expr("int(substr(column_name, 2))")).collect()] == [1, 2, 3, 4] + [5] * 8


def test_appended_profile_groups_short_rows_and_keeps_one_copy(spark, scratch):
    numbers = spark.range(5).select(*[(F.col("id") % k).alias(f"c{k}") for k in range(1, 13)])
    for at in ("2024-02-01 08:30:15", "2024-02-02 08:30:15", "2024-02-01 08:30:15"):
        appended = profiles.append_profile(profiles.column_profile("numbers", numbers), f"{scratch}/history", at)
        assert _most_keys(appended) == 2
    history = profiles.read_profile_history(spark, f"{scratch}/history").groupBy("profiled_at").agg(F.count("*").alias("n"), F.sum("distinct_count").alias("d"))
    assert [(r.n, r.d) for r in history.collect()] == [(12, 50)] * 2


def test_gate_lists_the_broken_rules_of_each_receipt(spark):
    rules = spark.createDataFrame([
        (5, "Receipt_Base", "NOT_NULL", "AMOUNT"), (3, "receipt_base", "NOT_NULL", "currency"), (4, "receipt_base", "NOT_NULL", "currency"),
        (6, "receipt_base", "NOT_NULL", "no_such_column"), (7, "manage_contract", "NOT_NULL", "currency"), (8, "receipt_base", "SQL", "amount"),
    ], "rule_id bigint, table_name string, check_type string, column_name string")
    rows = spark.createDataFrame([(1, 1.0, "CNY"), (2, None, ""), (3, float("nan"), " "), (4, None, "USD")], "receipt_id bigint, amount double, currency string")
    got = {r.receipt_id: r.broken_rules for r in receipts.gate_receipts(rows, rules).collect()}
    assert got == {1: [], 2: [3, 4, 5], 3: [], 4: [5]}
    assert {tuple(r.broken_rules) for r in receipts.gate_receipts(rows, rules.limit(0)).collect()} == {()}
