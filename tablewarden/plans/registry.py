"""Maintaining the check registry (``check_rules``).

Edits, merges and schema changes publish a new version of the registry, so
a check run reads either the old or the new registry, never a mixture.
Validation and lineage resolve the rules' SQL with Spark's own parser and
analyzer, without running any rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewarden.functions.text import byte_length, strip_white
from tablewarden.operators.edits import edit_rows, latest_changes, merge_changes
from tablewarden.operators.history import versions_from_events
from tablewarden.operators.tables import TableStore
from tablewarden.plans.checks import analyze_sql, null_rule_outcomes, rule_sql_text, sql_rule_outcomes, wrap_as_subquery
from tablewarden.plans.common import new_store, read, register_checked_tables
from tablewarden.sources.schemas import WIDTHS

RULE_FIELDS = ["table_name", "check_type", "column_name", "sql_code"]
_ORDER = ["changed_at", "change_id"]


def apply_rule_edits(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """The registry with each rule's latest ``U`` change applied; rows never added or removed."""
    updates = latest_changes(changes.where(F.upper("op") == "U"), "rule_id", _ORDER)
    return edit_rows(rules, updates, ["rule_id"], RULE_FIELDS, check=False)


def check_rules_edit_publish(spark: SparkSession, root: str) -> DataFrame:
    """Apply the registry's update edits and publish the edited registry as a new version."""
    store = new_store(spark, "registry-edit")
    store.publish("check_rules", read(spark, root, "check_rules"), widths=WIDTHS["check_rules"])
    edited = apply_rule_edits(store.read("check_rules"), read(spark, root, "rule_changes"))
    return store.publish("check_rules", edited)


CHECK_RULES_EDIT_PUBLISH_SQL = """
WITH c AS (SELECT DISTINCT * FROM rule_changes WHERE upper(op) = 'U'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY changed_at DESC, change_id DESC) rn FROM c) WHERE rn = 1)
SELECT r.rule_id,
       CASE WHEN l.rule_id IS NULL THEN r.table_name ELSE l.table_name END AS table_name,
       CASE WHEN l.rule_id IS NULL THEN r.check_type ELSE l.check_type END AS check_type,
       CASE WHEN l.rule_id IS NULL THEN r.column_name ELSE l.column_name END AS column_name,
       CASE WHEN l.rule_id IS NULL THEN r.sql_code ELSE l.sql_code END AS sql_code,
       r.owner, r.created_at
FROM check_rules r LEFT JOIN l ON r.rule_id = l.rule_id
"""


def merge_rule_changes(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Registry after its change feed: inserts, updates and deletes by latest change per rule."""
    latest = latest_changes(changes, "rule_id", _ORDER)
    return merge_changes(
        rules, latest, "rule_id", RULE_FIELDS, upsert_ops=["U", "I"], delete_ops=["D"],
        on_insert={"owner": F.col("_c_changed_by"), "created_at": F.col("_c_changed_at")},
    )


def check_rules_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the registry change feed into the registry and publish the result."""
    store = new_store(spark, "registry-upsert")
    store.publish("check_rules", read(spark, root, "check_rules"), widths=WIDTHS["check_rules"])
    merged = merge_rule_changes(store.read("check_rules"), read(spark, root, "rule_changes"))
    return store.publish("check_rules", merged)


CHECK_RULES_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT * FROM rule_changes),
l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, upper(op) AS uop,
        row_number() OVER (PARTITION BY rule_id ORDER BY changed_at DESC, change_id DESC) rn FROM c) WHERE rn = 1)
SELECT r.rule_id,
       CASE WHEN l.uop IN ('U', 'I') THEN l.table_name ELSE r.table_name END AS table_name,
       CASE WHEN l.uop IN ('U', 'I') THEN l.check_type ELSE r.check_type END AS check_type,
       CASE WHEN l.uop IN ('U', 'I') THEN l.column_name ELSE r.column_name END AS column_name,
       CASE WHEN l.uop IN ('U', 'I') THEN l.sql_code ELSE r.sql_code END AS sql_code,
       r.owner, r.created_at
FROM check_rules r LEFT JOIN l ON r.rule_id = l.rule_id
WHERE l.uop IS NULL OR l.uop <> 'D'
UNION ALL
SELECT l.rule_id, l.table_name, l.check_type, l.column_name, l.sql_code, l.changed_by, l.changed_at
FROM l WHERE l.uop IN ('U', 'I') AND l.rule_id NOT IN (SELECT rule_id FROM check_rules)
"""


def rule_history(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each rule with its validity interval.

    Version 1 of a registry rule is its stored state from ``created_at``;
    each distinct change (ordered by time, then id) ends the open version and
    a ``U``/``I`` change opens the next one; a ``D`` opens none.
    """
    initial = rules.select(
        "rule_id", *RULE_FIELDS, F.col("created_at").alias("ts"), F.lit(0).alias("_phase"),
        F.lit(None).cast("bigint").alias("change_id"), F.lit(True).alias("_opens"),
    )
    ch = F.upper(F.col("op"))
    feed = changes.distinct().select(
        "rule_id", *RULE_FIELDS, F.col("changed_at").alias("ts"), F.lit(1).alias("_phase"), "change_id",
        F.coalesce(ch.isin("U", "I"), F.lit(False)).alias("_opens"),
    )
    events = initial.unionByName(feed)
    return versions_from_events(events, "rule_id", ["_phase", "ts", "change_id"], "_opens", "ts", RULE_FIELDS)


def check_rules_history(spark: SparkSession, root: str) -> DataFrame:
    return rule_history(read(spark, root, "check_rules"), read(spark, root, "rule_changes"))


CHECK_RULES_HISTORY_SQL = """
WITH e AS (
  SELECT rule_id, table_name, check_type, column_name, sql_code, created_at AS ts, 0 AS phase,
         CAST(NULL AS BIGINT) AS change_id, true AS opens FROM check_rules
  UNION ALL
  SELECT rule_id, table_name, check_type, column_name, sql_code, changed_at, 1, change_id,
         coalesce(upper(op) IN ('U', 'I'), false) FROM (SELECT DISTINCT * FROM rule_changes)),
n AS (SELECT *, lead(ts) OVER (PARTITION BY rule_id ORDER BY phase, ts, change_id) AS valid_to FROM e)
SELECT rule_id, CAST(row_number() OVER (PARTITION BY rule_id ORDER BY phase, ts, change_id) AS INTEGER) AS version,
       table_name, check_type, column_name, sql_code, ts AS valid_from, valid_to
FROM n WHERE opens
"""


# -- schema changes ------------------------------------------------------------------------------
def add_sql_column(store: TableStore, name: str = "check_rules") -> DataFrame:
    """Add the nullable 500-byte text column ``SQL`` to the registry; existing rows read NULL."""
    return store.add_column(name, "SQL", T.StringType(), width=500)


def rename_sql_column(store: TableStore, name: str = "check_rules") -> DataFrame:
    """Rename the registry's ``SQL`` column to ``sql_code``, keeping values, width and position."""
    return store.rename_column(name, "SQL", "sql_code")


# -- validation and lineage ----------------------------------------------------------------------
_VALIDATION = T.StructType([T.StructField("rule_id", T.LongType()), T.StructField("sql_resolves", T.BooleanType())])


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def validate_rules(spark: SparkSession, rules: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``(rule_id, reason)``: the first reason a rule cannot run, NULL when valid.

    Only the SQL texts are resolved (on the driver, by Spark's analyzer, without
    running them); every other test is a column expression over the registry.
    The four checked tables must be registered as views.
    """
    sql_rules = rules.where(F.col("check_type") == "SQL").select("rule_id", "sql_code").collect()
    cache: dict[str, bool] = {}
    resolved = []
    for r in sql_rules:
        text = rule_sql_text(r.sql_code)
        if text is None:
            continue
        if text not in cache:
            cache[text] = analyze_sql(spark, text).plan is not None
        resolved.append((r.rule_id, cache[text]))
    resolves = spark.createDataFrame(resolved, _VALIDATION)
    known = spark.createDataFrame(
        [(t.lower(), c.lower()) for t, df in tables.items() for c in df.columns], "t string, c string"
    ).withColumn("_known_column", F.lit(True))
    first_of_kind = F.min("rule_id").over(Window.partitionBy(*RULE_FIELDS))
    r = (
        rules.join(resolves, "rule_id", "left")
        .join(known, (F.lower("table_name") == F.col("t")) & (F.lower("column_name") == F.col("c")), "left")
        .withColumn("_first", first_of_kind)
    )
    table_known = F.lower("table_name").isin(*[t.lower() for t in tables])
    reason = (
        F.when(_blank("table_name"), "NO_TABLE")
        .when(~F.coalesce(F.col("check_type").isin("NOT_NULL", "SQL"), F.lit(False)), "BAD_TYPE")
        .when((F.col("check_type") == "NOT_NULL") & _blank("column_name"), "NO_COLUMN")
        .when((F.col("check_type") == "SQL") & (F.col("sql_code").isNull() | (strip_white("sql_code") == "")), "NO_SQL")
        .when(~table_known, "UNKNOWN_TABLE")
        .when((F.col("check_type") == "NOT_NULL") & F.col("_known_column").isNull(), "UNKNOWN_COLUMN")
        .when(F.coalesce(byte_length("sql_code") > WIDTHS["check_rules"]["sql_code"], F.lit(False)), "TOO_LONG")
        .when((F.col("check_type") == "SQL") & ~F.coalesce(F.col("sql_resolves"), F.lit(False)), "NOT_A_QUERY")
        .when(F.col("rule_id") > F.col("_first"), "DUPLICATE")
    )
    return r.select("rule_id", reason.alias("reason"))


def check_rules_validate(spark: SparkSession, root: str) -> DataFrame:
    """Flag registry rules that cannot run, with the first reason, before a run."""
    tables = register_checked_tables(spark, root)
    return validate_rules(spark, read(spark, root, "check_rules"), tables)


def tables_read(spark: SparkSession, text: str) -> list[str] | None:
    """Tables a single query reads, as written and lower-cased; None if it is not one query.

    Spark parses the query, and its plan is walked with the names that ``WITH``
    clauses define.  Such a name hides a table only where it is in scope: not in
    its own definition, nor outside its query.  Comments never reach the plan.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parsePlan(text)
        plan = parser.parsePlan(wrap_as_subquery(text))
    except Exception:  # unparsable text reads no table
        return None
    found: set[str] = set()
    _collect_tables(plan, frozenset(), found)
    return sorted(found)


def _items(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def _collect_tables(plan, hidden: frozenset[str], found: set[str]) -> None:
    kind = plan.nodeName()
    if kind == "UnresolvedWith":
        for definition in _items(plan.cteRelations()):
            name = definition._1().lower()
            _collect_tables(definition._2(), hidden | {name} if plan.allowRecursion() else hidden, found)
            hidden |= {name}
        _collect_tables(plan.child(), hidden, found)
        return
    if kind == "UnresolvedRelation":
        name = ".".join(part.lower() for part in _items(plan.multipartIdentifier()))
        if name not in hidden:
            found.add(name)
    for part in [*_items(plan.children()), *_items(plan.subqueries())]:
        _collect_tables(part, hidden, found)


def sql_lineage(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """``(rule_id, table_read)`` for every SQL rule whose text is a single query."""
    rows = []
    cache: dict[str, list[str] | None] = {}
    for r in rules.where(F.col("check_type") == "SQL").select("rule_id", "sql_code").collect():
        text = rule_sql_text(r.sql_code)
        if text is None:
            continue
        if text not in cache:
            cache[text] = tables_read(spark, text)
        for t in cache[text] or []:
            rows.append((r.rule_id, t))
    return spark.createDataFrame(rows, "rule_id bigint, table_read string")


def check_rules_sql_lineage(spark: SparkSession, root: str) -> DataFrame:
    return sql_lineage(spark, read(spark, root, "check_rules"))


def receipt_null_rules(rules: DataFrame, receipts_schema: T.StructType) -> list[tuple[int, str, str, str]]:
    """``(rule_id, table_name, check_type, column)`` of the runnable NOT_NULL rules on receipt_base."""
    columns = {f.name.lower(): f.name for f in receipts_schema.fields}
    out = []
    for r in rules.where((F.col("check_type") == "NOT_NULL") & (F.lower("table_name") == "receipt_base")).collect():
        if r.column_name and r.column_name.lower() in columns:
            out.append((r.rule_id, r.table_name, r.check_type, columns[r.column_name.lower()]))
    return out


# -- coverage ------------------------------------------------------------------------------------
def rule_coverage_of(rules: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of the checked tables: how many NOT_NULL rules would check it.

    A rule covers a column when its check_type is exactly ``NOT_NULL`` and its
    table and column names match ignoring case (not surrounding spaces), the
    way the checker resolves them.  Columns with ``rules = 0`` are unchecked.
    """
    spark = rules.sparkSession
    columns = spark.createDataFrame(
        [(t, c, t.lower(), c.lower()) for t, df in tables.items() for c in df.columns],
        "table_name string, column_name string, _t string, _c string",
    )
    null_rules = rules.where(F.col("check_type") == "NOT_NULL").select(
        F.lower("table_name").alias("_t"), F.lower("column_name").alias("_c"), "rule_id"
    )
    counted = null_rules.groupBy("_t", "_c").agg(F.count(F.lit(1)).alias("rules"), F.min("rule_id").alias("first_rule_id"))
    return columns.join(counted, ["_t", "_c"], "left").select(
        "table_name", "column_name", F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"), "first_rule_id"
    )


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the four checked tables with the number of NOT_NULL rules covering each."""
    from tablewarden.sources.schemas import CHECKED_TABLES

    tables = {t: read(spark, root, t) for t in CHECKED_TABLES}
    return rule_coverage_of(read(spark, root, "check_rules"), tables)


def _coverage_sql() -> str:
    from tablewarden.sources.schemas import CHECKED_TABLES, DECLARED

    values = ", ".join(f"('{t}', '{f.name}')" for t in CHECKED_TABLES for f in DECLARED[t].fields)
    return f"""
WITH cols(table_name, column_name) AS (VALUES {values}),
r AS (SELECT lower(table_name) AS t, lower(column_name) AS c, count(*) AS rules, min(rule_id) AS first_rule_id
      FROM check_rules WHERE check_type = 'NOT_NULL' GROUP BY 1, 2)
SELECT cols.table_name, cols.column_name, coalesce(r.rules, 0) AS rules, r.first_rule_id
FROM cols LEFT JOIN r ON lower(cols.table_name) = r.t AND lower(cols.column_name) = r.c
"""


RULE_COVERAGE_SQL = _coverage_sql()


# -- duplicates ----------------------------------------------------------------------------------
def without_duplicate_rules(rules: DataFrame) -> DataFrame:
    """The registry without rules that repeat a smaller rule_id's four fields (NULL equal to NULL)."""
    first = rules.groupBy(*RULE_FIELDS).agg(F.min("rule_id").alias("rule_id")).select("rule_id")
    return rules.join(first, "rule_id", "left_semi")


def check_rules_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Publish the registry with each repeated rule kept once, under its smallest id."""
    store = new_store(spark, "registry-dedup")
    return store.publish("check_rules", without_duplicate_rules(read(spark, root, "check_rules")), widths=WIDTHS["check_rules"])


CHECK_RULES_DEDUP_SQL = """
SELECT * FROM check_rules r
WHERE NOT EXISTS (
  SELECT 1 FROM check_rules s
  WHERE s.rule_id < r.rule_id AND s.table_name IS NOT DISTINCT FROM r.table_name
    AND s.check_type IS NOT DISTINCT FROM r.check_type AND s.column_name IS NOT DISTINCT FROM r.column_name
    AND s.sql_code IS NOT DISTINCT FROM r.sql_code)
"""


def changed_rules(old: DataFrame, new: DataFrame) -> DataFrame:
    """``rule_id`` with the ``old`` and ``new`` form of each rule that differs; a missing form is NULL."""
    def form(rules: DataFrame, name: str) -> DataFrame:
        return rules.select("rule_id", F.struct(*RULE_FIELDS).alias(name))

    return form(old, "old").join(form(new, "new"), "rule_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))


def preview_changes(old: DataFrame, new: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """What each changed rule finds in its old and in its new form.

    Both forms run as rules of one registry, so a table is scanned once for all
    of its NOT_NULL rules, and a text that stays runs once.  Nothing is published or logged.
    """
    spark = old.sparkSession
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    changed = spark.createDataFrame(changed_rules(old, new).collect(), changed_rules(old, new).schema)
    # Even numbers are old forms, odd ones new forms.
    forms = [changed.where(f"{f} IS NOT NULL").select((F.col("rule_id") * 2 + i).alias("rule_id"), f"{f}.*") for i, f in enumerate(("old", "new"))]
    both = forms[0].unionByName(forms[1])
    known = F.coalesce(F.col("check_type").isin("NOT_NULL", "SQL"), F.lit(False))
    invalid = both.where(~known).select("rule_id", F.lit(None).cast("bigint").alias("violations"), F.lit("INVALID_RULE").alias("condition"))
    outcomes = null_rule_outcomes(spark, both, tables).unionByName(sql_rule_outcomes(spark, both)).unionByName(invalid)
    result = F.when(F.col("condition").isNotNull(), "ERROR").when(F.col("violations") == 0, "PASS").otherwise("FAIL")
    found = outcomes.select(F.floor(F.col("rule_id") / 2).alias("rule_id"), (F.pmod("rule_id", F.lit(2)) == 1).alias("is_new"), result.alias("result"), "violations")
    return found.groupBy("rule_id").agg(*[
        F.max(F.when(F.col("is_new") == new_form, F.col(c))).alias(f"{name}_{c}")
        for name, new_form in (("old", False), ("new", True)) for c in ("result", "violations")
    ])


def rule_changes_preview(spark: SparkSession, root: str) -> DataFrame:
    """What pending registry edits would change in the results of their rules."""
    rules = read(spark, root, "check_rules")
    return preview_changes(rules, merge_rule_changes(rules, read(spark, root, "rule_changes")), register_checked_tables(spark, root))
