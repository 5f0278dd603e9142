import datetime as dt

from tablewarden.plans.registry import preview_changes, rule_history, tables_read, validate_rules
from tablewarden.sources.schemas import CHECK_RULES, CHECK_STATUS, MANAGE_CONTRACT, RECEIPT_BASE, REPORT_STATUS, RULE_CHANGES

T0 = dt.datetime(2021, 1, 1)


def test_lineage_reads_tables_not_aliases_ctes_or_comments(spark):
    assert tables_read(spark, "SELECT r.* FROM receipt_base r LEFT JOIN Manage_Contract c ON r.contract_id = c.contract_id") == [
        "manage_contract", "receipt_base"]
    assert tables_read(spark, "WITH x AS (SELECT * FROM report_status) SELECT * FROM x -- FROM check_status") == ["report_status"]
    assert tables_read(spark, "SELECT * FROM (SELECT * FROM check_status) s WHERE 1 IN (SELECT 1 FROM other.t)") == [
        "check_status", "other.t"]
    assert tables_read(spark, "DROP TABLE manage_contract") is None
    assert tables_read(spark, "SELECT * FRM receipt_base") is None


def test_validation_gives_the_first_reason(spark):
    empty = {n: spark.createDataFrame([], s) for n, s in
             [("manage_contract", MANAGE_CONTRACT), ("receipt_base", RECEIPT_BASE), ("report_status", REPORT_STATUS), ("check_status", CHECK_STATUS)]}
    for n, df in empty.items():
        df.createOrReplaceTempView(n)
    rules = [
        (1, "", "NOT_NULL", "x", None), (2, "receipt_base", "not_null", "amount", None),
        (3, "receipt_base", "NOT_NULL", None, None), (4, "receipt_base", "SQL", None, "  "),
        (5, " receipt_base", "NOT_NULL", "amount", None), (6, "receipt_base", "NOT_NULL", "nope", None),
        (7, "receipt_base", "SQL", None, "SELECT * FROM receipt_base WHERE remark = '" + "x" * 600 + "'"),
        (8, "receipt_base", "SQL", None, "DELETE FROM receipt_base"), (9, "RECEIPT_BASE", "NOT_NULL", "AMOUNT", None),
        (10, "RECEIPT_BASE", "NOT_NULL", "AMOUNT", None), (11, "receipt_base", "SQL", None, "SELECT * FROM receipt_base;"),
        (12, "receipt_base", "SQL", None, "SELECT nope FROM receipt_base"),
    ]
    df = spark.createDataFrame([(*r, "o", T0) for r in rules], CHECK_RULES)
    got = {r.rule_id: r.reason for r in validate_rules(spark, df, empty).collect()}
    assert got == {1: "NO_TABLE", 2: "BAD_TYPE", 3: "NO_COLUMN", 4: "NO_SQL", 5: "UNKNOWN_TABLE", 6: "UNKNOWN_COLUMN",
                   7: "TOO_LONG", 8: "NOT_A_QUERY", 9: None, 10: "DUPLICATE", 11: None, 12: "NOT_A_QUERY"}


def test_history_versions_and_intervals(spark):
    rules = spark.createDataFrame([(1, "a", "SQL", None, "q1", "o", T0)], CHECK_RULES)
    t = [T0 + dt.timedelta(days=d) for d in range(5)]
    changes = spark.createDataFrame(
        [
            (10, 1, "u", "a", "SQL", None, "q2", t[1], "x"), (10, 1, "u", "a", "SQL", None, "q2", t[1], "x"),
            (11, 1, "D", None, None, None, None, t[2], "x"), (12, 1, "I", "a", "SQL", None, "q3", t[3], "x"),
            (13, 2, "D", None, None, None, None, t[1], "x"), (14, 2, "I", "b", "SQL", None, "z", t[4], "x"),
            (15, 2, "U", "b", "SQL", None, "z2", t[4], "x"),
        ],
        RULE_CHANGES,
    )
    got = sorted((r.rule_id, r.version, r.sql_code, r.valid_from, r.valid_to) for r in rule_history(rules, changes).collect())
    assert got == [
        (1, 1, "q1", T0, t[1]), (1, 2, "q2", t[1], t[2]), (1, 3, "q3", t[3], None),
        (2, 1, "z", t[4], t[4]), (2, 2, "z2", t[4], None),
    ]


def test_lineage_follows_the_scope_of_with_names(spark):
    assert tables_read(spark, "WITH receipt_base AS (SELECT * FROM receipt_base WHERE amount > 0) SELECT * FROM receipt_base") == ["receipt_base"]
    assert tables_read(spark, "WITH a AS (SELECT * FROM t), b AS (SELECT * FROM a) SELECT * FROM b WHERE x IN (SELECT y FROM a JOIN u)") == ["t", "u"]
    assert tables_read(spark, "SELECT * FROM (WITH a AS (SELECT 1) SELECT * FROM a) JOIN a") == ["a"]
    assert tables_read(spark, "SELECT (SELECT max(x) FROM Other.T) FROM s WHERE EXISTS (SELECT * FROM v)") == ["other.t", "s", "v"]


def test_preview_runs_both_forms_of_changed_rules_only(spark):
    tables = {"t": spark.createDataFrame([(1, None), (2, ""), (3, "x")], "a int, b string")}
    fields = "rule_id bigint, table_name string, check_type string, column_name string, sql_code string"
    old = spark.createDataFrame([
        (1, "t", "NOT_NULL", "a", None), (2, "t", "SQL", None, "SELECT * FROM t WHERE a > 1"), (3, "t", "NOT_NULL", "b", None), (4, "t", "UNIQUE", "b", None)], fields)
    new = spark.createDataFrame([
        (1, "t", "NOT_NULL", "b", None), (2, "t", "SQL", None, "SELECT 1/0 FROM t"), (3, "t", "NOT_NULL", "b", None), (5, "T", "NOT_NULL", "A", None)], fields)
    got = {tuple(r) for r in preview_changes(old, new, tables).collect()}
    assert got == {(1, "PASS", 0, "FAIL", 2), (2, "FAIL", 2, "ERROR", None), (4, "ERROR", None, None, None), (5, None, None, "PASS", 0)}
