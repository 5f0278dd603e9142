import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewarden.operators.tables import TableStore
from tablewarden.plans import checks
from tablewarden.plans.checks import append_run, run_rules, wrap_as_subquery
from tablewarden.sources.schemas import CHECK_RULES, CHECK_STATUS, MANAGE_CONTRACT, RECEIPT_BASE, REPORT_STATUS, WIDTHS

AT = "2024-02-01 08:30:15"
T0 = dt.datetime(2024, 1, 1)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


@pytest.fixture
def tables(spark):
    contracts = [_row(MANAGE_CONTRACT, contract_id=i, leader_name=v, signed_date=T0) for i, v in enumerate([None, "", " ", "x"])]
    receipts = [_row(RECEIPT_BASE, receipt_id=i, budget_profit=v, amount=None, loaded_at=T0)
                for i, v in enumerate([None, float("nan"), -1.0, 2.0])]
    reports = [_row(REPORT_STATUS, status_id=1, run_id=1, status="RUNNING", status_time=T0, received_at=T0)]
    return {
        "manage_contract": spark.createDataFrame(contracts, MANAGE_CONTRACT),
        "receipt_base": spark.createDataFrame(receipts, RECEIPT_BASE),
        "report_status": spark.createDataFrame(reports, REPORT_STATUS),
        "check_status": spark.createDataFrame([], CHECK_STATUS),
    }


RULES = [
    (1, "manage_contract", "NOT_NULL", "leader_name", None),
    (2, "manage_contract", "NOT_NULL", "signed_date", None),
    (3, "receipt_base", "NOT_NULL", "budget_profit", None),
    (4, "receipt_base", "SQL", None, "SELECT * FROM receipt_base WHERE budget_profit < 0"),
    (5, "report_status", "SQL", None, "SELECT * FROM report_status WHERE status_id < 0;"),
    (6, "missing_table", "NOT_NULL", "id", None),
    (7, "manage_contract", "NOT_NULL", "missing_column", None),
    (8, "manage_contract", "SQL", None, "DROP TABLE manage_contract"),
    (9, None, "SQL", None, None),
    (10, "manage_contract", "UNIQUE", "contract_id", None),
    (11, "check_status", "NOT_NULL", "table_name", None),
    (12, " receipt_base ", "NOT_NULL", "amount", None),
    (13, "RECEIPT_BASE", "NOT_NULL", "AMOUNT", None),
    (14, "manage_contract", "SQL", None, "  SELECT * FROM manage_contract WHERE leader_name = ' ' -- blank\n ;"),
    (15, "receipt_base", "SQL", None, "SELECT * FROM no_such_table"),
    (16, "manage_contract", "NOT_NULL", "leader_name", None),
]

EXPECTED = {
    1: ("FAIL", "rule 1: 2 rows"),
    2: ("PASS", "rule 2: 0 rows"),
    3: ("FAIL", "rule 3: 1 rows"),
    4: ("FAIL", "rule 4: 1 rows"),
    5: ("PASS", "rule 5: 0 rows"),
    6: ("ERROR", "rule 6: TABLE_OR_VIEW_NOT_FOUND"),
    7: ("ERROR", "rule 7: UNRESOLVED_COLUMN.WITH_SUGGESTION"),
    8: ("ERROR", "rule 8: PARSE_SYNTAX_ERROR"),
    9: ("ERROR", "rule 9: INVALID_RULE"),
    10: ("ERROR", "rule 10: INVALID_RULE"),
    11: ("PASS", "rule 11: 0 rows"),
    12: ("ERROR", "rule 12: TABLE_OR_VIEW_NOT_FOUND"),
    13: ("FAIL", "rule 13: 4 rows"),
    14: ("FAIL", "rule 14: 1 rows"),
    15: ("ERROR", "rule 15: TABLE_OR_VIEW_NOT_FOUND"),
    16: ("FAIL", "rule 16: 2 rows"),
}


def _rules(spark):
    return spark.createDataFrame([(*r, "owner", T0) for r in RULES], CHECK_RULES)


def test_every_rule_gives_one_row_and_broken_rules_stay_isolated(spark, tables):
    rows = run_rules(spark, _rules(spark), tables, "test", AT).collect()
    assert len(rows) == len(RULES)
    got = {int(r.error_notes.split(":")[0].split()[1]): (r.check_result, r.error_notes) for r in rows}
    assert got == EXPECTED
    assert {r.db_environment for r in rows} == {"test"}
    assert {r.checking_time for r in rows} == {dt.datetime(2024, 2, 1, 8, 30, 15)}
    by_id = {int(r.error_notes.split(":")[0].split()[1]): r for r in rows}
    assert by_id[12].table_name == " receipt_base " and by_id[10].check_type == "UNIQUE"


def test_statements_in_rules_never_run(spark, tables):
    run_rules(spark, _rules(spark), tables, "test", AT).collect()
    assert spark.table("manage_contract").count() == 4


def test_wrapped_text_keeps_trailing_comments_inside(spark):
    assert spark.sql(wrap_as_subquery("SELECT 1 AS x -- note")).count() == 1


def test_null_rules_of_a_table_share_one_scan(spark, small):
    from tablewarden.plans.checks import null_rule_outcomes
    from tablewarden.plans.common import read
    from tablewarden.sources.schemas import CHECKED_TABLES

    tables = {t: read(spark, small, t) for t in CHECKED_TABLES}
    plan = null_rule_outcomes(spark, read(spark, small, "check_rules"), tables)._jdf.queryExecution().executedPlan().toString()
    for t in CHECKED_TABLES:
        assert plan.count(f"{t}.parquet]") == 1, t


def test_rule_counts_equal_the_null_filter(spark, odd):
    from tablewarden.operators.relational import filter_is_null
    from tablewarden.plans.checks import null_rule_outcomes
    from tablewarden.plans.common import read
    from tablewarden.sources.schemas import CHECKED_TABLES

    tables = {t: read(spark, odd, t) for t in CHECKED_TABLES}
    rules = read(spark, odd, "check_rules")
    counted = {r.rule_id: r.violations for r in null_rule_outcomes(spark, rules, tables).collect() if r.condition is None}
    assert counted
    for r in rules.where(F.col("rule_id").isin(list(counted))).collect():
        assert counted[r.rule_id] == filter_is_null(tables[r.table_name.lower()], r.column_name).count()


def test_a_run_that_does_not_fit_the_log_appends_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    store.create_table("log", CHECK_STATUS, WIDTHS["check_status"])
    t = dt.datetime(2024, 2, 1)
    rows = spark.createDataFrame([("test", "t", "SQL", "FAIL", "rule 1: 1 rows", t), ("test", "t", "SQL", "ERROR", "x" * 1001, t)], CHECK_STATUS)
    with pytest.raises(ValueError):
        append_run(store, "log", rows)
    assert store.read("log").count() == 0
    ok = rows.where(F.length("error_notes") < 100)
    append_run(store, "log", ok)
    append_run(store, "log", ok)
    assert store.read("log").count() == 2


def test_check_run_grows_the_log_by_the_registry(spark, small):
    from tablewarden.plans import checks
    from tablewarden.plans.common import read

    rows = checks.check_run(spark, small)
    assert rows.count() == read(spark, small, "check_rules").count()
    assert rows.where(F.col("check_result").isNull()).count() == 0


def test_append_status_conforms_results_into_the_log(spark, scratch, tables):
    from tablewarden.plans.checks import append_status
    from tablewarden.sources.links import scan_table

    store = TableStore(spark, scratch)
    store.create_table("check_status", CHECK_STATUS, WIDTHS["check_status"])
    results = run_rules(spark, _rules(spark), tables, "", "2024-02-01 08:30:15.750")
    appended = append_status(results, store)
    assert appended.count() == len(RULES)
    assert appended.where(F.col("db_environment").isNotNull()).count() == 0
    assert {r.checking_time for r in appended.collect()} == {dt.datetime(2024, 2, 1, 8, 30, 15)}
    store.view("check_status")
    assert scan_table(spark, "check_status").count() == len(RULES)


def test_sql_rules_see_the_log_as_it_was_before_their_run(spark, scratch, small):
    from tablewarden.plans.checks import execute_run

    store = TableStore(spark, scratch)
    store.create_table("log", CHECK_STATUS, WIDTHS["check_status"])
    rules = spark.createDataFrame(
        [(1, "check_status", "SQL", None, "SELECT * FROM check_status", "o", T0),
         (2, "check_status", "NOT_NULL", "check_result", None, "o", T0)], CHECK_RULES)
    first = {r.error_notes for r in execute_run(spark, small, store, "log", "t", "2024-01-01 00:00:00", rules=rules).collect()}
    second = {r.error_notes for r in execute_run(spark, small, store, "log", "t", "2024-01-02 00:00:00", rules=rules).collect()}
    assert first == {"rule 1: 0 rows", "rule 2: 0 rows"}
    assert second == {"rule 1: 2 rows", "rule 2: 0 rows"}
    assert store.read("log").count() == 4


def test_jobs_on_empty_tables_return_empty_results(spark, scratch):
    from tablewarden.plans import receipts, reports
    from tablewarden.sources.schemas import RECEIPT_BASE, REPORT_STATUS

    spark.createDataFrame([], REPORT_STATUS).write.parquet(f"{scratch}/w/report_status.parquet")
    spark.createDataFrame([], RECEIPT_BASE).write.parquet(f"{scratch}/w/receipt_base.parquet")
    assert reports.report_stuck_runs(spark, f"{scratch}/w").count() == 0
    assert receipts.receipt_incremental_check(spark, f"{scratch}/w").count() == 0


def test_sql_rules_report_hidden_errors_and_unbalanced_text(spark, small):
    checks.register_checked_tables(spark, small)
    texts = ["SELECT 1/0 FROM manage_contract", "SELECT 1) a, (SELECT 2", "SELECT map('a', 1) AS m, 2 AS m"]
    got = checks.count_sql_texts(spark, [checks.analyze_sql(spark, t) for t in texts])
    assert [got[t] for t in texts] == [(None, "DIVIDE_BY_ZERO"), (None, "PARSE_SYNTAX_ERROR"), (1, None)]


def test_violation_rows_are_those_that_a_run_counts(spark, odd):
    root = odd
    logged = {}
    for r in checks.check_run(spark, root).collect():
        rule, rest = r.error_notes[5:].split(": ", 1)
        logged[int(rule)] = int(rest.split()[0]) if r.check_result == "FAIL" else 0
    rows = checks.check_violation_rows(spark, root)
    assert {r.rule_id: r["count"] for r in rows.groupBy("rule_id").count().collect()} == {k: n for k, n in logged.items() if n}


def test_violation_rows_keep_whole_values_and_isolate_broken_rules(spark, scratch):
    import json

    at = dt.datetime(2024, 3, 1, 5, 6, 7, 123456)
    tables = {"t": spark.createDataFrame([(None, 0.1, at, "é"), (None, 0.1, at, "é"), (7, None, None, "")], "a int, x double, at timestamp_ntz, s string")}
    rules = spark.createDataFrame([
        (1, "T", "NOT_NULL", "A", None), (2, "t", "NOT_NULL", "s", None), (3, None, "SQL", None, "SELECT x AS v, x AS w FROM t WHERE a IS NULL"),
        (4, "t", "SQL", None, "SELECT 1/0 FROM t"), (5, "t", "SQL", None, "DROP TABLE t"), (6, "t", "SQL", None, "SELECT x AS v, x AS w FROM t WHERE a IS NULL")],
        "rule_id bigint, table_name string, check_type string, column_name string, sql_code string")
    rows = sorted((r.rule_id, r.table_name, json.loads(r.record)) for r in checks.violation_rows(rules, tables, TableStore(spark, scratch)).collect() if r.table_name)
    assert [r[:2] for r in rows] == [(1, "T"), (1, "T"), (2, "t"), (6, "t"), (6, "t")]
    assert rows[0][2] == {"x": 0.1, "at": "2024-03-01T05:06:07.123456", "s": "é"} and rows[2][2] == {"a": 7, "s": ""} and rows[3][2] == {"v": 0.1, "w": 0.1}
