import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewarden.operators.relational import filter_is_null, project_columns, sort_ascending
from tablewarden.plans import inspections


def test_null_filter_treats_empty_text_as_missing(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "a")], "id int, v string")
    assert sorted(r.id for r in filter_is_null(df, "v").collect()) == [1, 2]
    assert [r.id for r in filter_is_null(df, "v", empty_is_null=False).collect()] == [1]


def test_null_filter_on_numbers_never_compares_with_empty_text(spark):
    df = spark.createDataFrame([(1, None), (2, 0.0), (3, float("nan"))], "id int, v double")
    assert [r.id for r in filter_is_null(df, "V").collect()] == [1]


def test_sort_puts_nulls_last_and_compares_code_points(spark):
    df = spark.createDataFrame([("a",), (None,), ("B",), (" x",)], "t string")
    assert [r.t for r in sort_ascending(df, "t").collect()] == [" x", "B", "a", None]


def test_projection_rejects_unknown_columns(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        project_columns(df, ["b"])


def test_leader_filter_reaches_the_scan(spark, small):
    plan = inspections.contracts_without_leader(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(IsNull(leader_name),EqualTo(leader_name,))]" in plan


def test_profit_extract_reads_one_column(spark, small):
    plan = inspections.receipt_profit_extract(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<budget_profit:double>" in plan


def test_registry_sort_order_holds_on_whole_table(spark, odd):
    names = [r.table_name for r in inspections.check_rules_by_table(spark, odd).collect()]
    present = [n for n in names if n is not None]
    assert present == sorted(present)
    assert names[len(present):] == [None] * (len(names) - len(present))


def test_linked_copy_keeps_nan_null_and_microseconds(spark, scratch):
    from tablewarden.operators.tables import TableStore
    from tablewarden.sources.links import Link
    from tablewarden.sources.schemas import RECEIPT_BASE

    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    rows = [(1, None, "r1", ts, None, float("nan"), "", None, None, ts), (1, None, "r1", ts, None, float("nan"), "", None, None, ts)]
    spark.createDataFrame(rows, RECEIPT_BASE).write.parquet(f"{scratch}/src/receipt_base.parquet")
    copy = inspections.copy_linked_table(spark, "receipt_base", Link("src", f"{scratch}/src"), TableStore(spark, f"{scratch}/dst"))
    got = copy.collect()
    assert len(got) == 2 and got[0].loaded_at == ts and got[0].budget_profit != got[0].budget_profit
    assert copy.where(F.col("amount").isNull()).count() == 2
