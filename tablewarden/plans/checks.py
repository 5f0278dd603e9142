"""The checker: run the registry's rules and log one result per rule.

A rule is a row of the registry (``check_rules``).  ``NOT_NULL`` rules count
the missing values of one column; ``SQL`` rules run their stored query and
count the rows it returns (each row is one violation).  Results use the six
columns of the log (``check_status``):

* ``db_environment`` -- the environment label of the run;
* ``table_name``, ``check_type`` -- copied from the rule;
* ``check_result`` -- ``PASS`` (no violations), ``FAIL`` or ``ERROR``;
* ``error_notes`` -- ``rule <id>: <n> rows`` or ``rule <id>: <CONDITION>``;
* ``checking_time`` -- the time of the run, the same for all its rows.

Scale: the rules are a small control table, so they are read on the driver
to build the jobs; the checked tables never leave the executors.  All
``NOT_NULL`` rules of one table are answered by a single aggregate over one
scan of it; every distinct SQL text runs once, as a job of its own, several at
a time, and only per-rule counts reach the driver.  A rule that fails, in analysis
or at run time, costs only itself.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewarden.functions.notes import rule_id_of
from tablewarden.functions.text import is_missing
from tablewarden.operators.conform import conform_runs
from tablewarden.operators.tables import TableStore
from tablewarden.plans.common import new_store, read, register_checked_tables
from tablewarden.sources.links import warehouse_link
from tablewarden.sources.schemas import CHECK_STATUS, CHECKED_TABLES, WIDTHS

LOG_COLUMNS = [f.name for f in CHECK_STATUS.fields]
RUN_ENVIRONMENT = "test"
RUN_AT = "2024-02-01 08:30:15"

_OUTCOME = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("violations", T.LongType()),
        T.StructField("condition", T.StringType()),
    ]
)


def at_literal(at: str | dt.datetime) -> Column:
    """A run time as a zone-less timestamp literal."""
    text = at.isoformat(sep=" ") if isinstance(at, dt.datetime) else str(at)
    return F.lit(text).cast("timestamp_ntz")


def condition_of(err: Exception) -> str:
    """The error condition Spark names for a failure, e.g. ``TABLE_OR_VIEW_NOT_FOUND``."""
    if isinstance(err, PySparkException):
        cond = err.getCondition()
        if cond:
            return cond
    return type(err).__name__.upper()


def rule_sql_text(sql_code: str | None) -> str | None:
    """The rule's query: surrounding white space and one trailing ``;`` removed."""
    if sql_code is None:
        return None
    text = sql_code.strip()
    if text.endswith(";"):
        text = text[:-1]
    return text if text.strip() else None


def wrap_as_subquery(text: str) -> str:
    """Wrap rule text so that only a single query can parse.

    The text sits on lines of its own, so a trailing ``--`` comment cannot
    swallow the closing parenthesis; statements such as ``DROP`` or
    ``DELETE`` are not queries and fail to parse inside ``FROM ( ... )``.
    """
    return f"SELECT * FROM (\n{text}\n) AS rule_rows"


@dataclass(frozen=True)
class SqlAnalysis:
    text: str
    plan: DataFrame | None
    condition: str | None


def analyze_sql(spark: SparkSession, text: str) -> SqlAnalysis:
    """Parse and resolve a rule's query without running it.

    The text must also parse alone: otherwise one that closes the surrounding
    parenthesis itself would pass as a query.
    """
    try:
        spark.sql(f"EXPLAIN\n{text}")
        return SqlAnalysis(text, spark.sql(wrap_as_subquery(text)), None)
    except Exception as err:  # every failure is a rule outcome
        return SqlAnalysis(text, None, condition_of(err))


def _outcome_frame(spark: SparkSession, outcomes: list[tuple]) -> DataFrame:
    return spark.createDataFrame(outcomes, _OUTCOME)


def _log_rows(rules: DataFrame, outcomes: DataFrame, environment: str, at) -> DataFrame:
    """Log rows of ``rules`` from their ``(rule_id, violations, condition)``."""
    joined = rules.join(outcomes, "rule_id", "left")
    n = F.col("violations")
    result = F.when(F.col("condition").isNotNull(), "ERROR").when(n == 0, "PASS").otherwise("FAIL")
    notes = F.when(
        F.col("condition").isNotNull(), F.concat(F.lit("rule "), F.col("rule_id").cast("string"), F.lit(": "), F.col("condition"))
    ).otherwise(F.concat(F.lit("rule "), F.col("rule_id").cast("string"), F.lit(": "), n.cast("string"), F.lit(" rows")))
    return joined.select(
        F.lit(environment).alias("db_environment"),
        "table_name",
        "check_type",
        result.alias("check_result"),
        notes.alias("error_notes"),
        at_literal(at).alias("checking_time"),
    )


def _checked(spark: SparkSession, root: str, tables: dict[str, DataFrame] | None) -> dict[str, DataFrame]:
    if tables is not None:
        return tables
    return {name: read(spark, root, name) for name in CHECKED_TABLES}


# -- NOT_NULL rules ------------------------------------------------------------------------------
def null_rule_outcomes(spark: SparkSession, rules: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``(rule_id, violations, condition)`` of every ``NOT_NULL`` rule in ``rules``.

    Table and column names match ignoring case but not surrounding spaces.
    A missing value is NULL, or ``''`` in a text column.  Each table is
    scanned once, with one ``count_if`` per distinct referenced column.
    """
    wanted = rules.where(F.col("check_type") == "NOT_NULL").select("rule_id", "table_name", "column_name").collect()
    by_lower = {name.lower(): df for name, df in tables.items()}
    outcomes: list[tuple] = []
    valid: list[tuple] = []
    needed: dict[str, set[str]] = {}
    for r in wanted:
        if not r.table_name or not r.column_name:
            outcomes.append((r.rule_id, None, "INVALID_RULE"))
            continue
        df = by_lower.get(r.table_name.lower())
        if df is None:
            outcomes.append((r.rule_id, None, "TABLE_OR_VIEW_NOT_FOUND"))
            continue
        field = next((f for f in df.schema.fields if f.name.lower() == r.column_name.lower()), None)
        if field is None:
            try:
                df.select(F.col("`" + r.column_name.replace("`", "``") + "`"))
                condition = "UNRESOLVED_COLUMN"
            except Exception as err:  # the failure is the outcome
                condition = condition_of(err)
            outcomes.append((r.rule_id, None, condition))
            continue
        valid.append((r.rule_id, r.table_name.lower(), field.name))
        needed.setdefault(r.table_name.lower(), set()).add(field.name)
    frames = [_outcome_frame(spark, outcomes)]
    counts = []
    for table, columns in needed.items():
        df = by_lower[table]
        types = {f.name: f.dataType for f in df.schema.fields}
        names = sorted(columns)
        per_column = df.agg(
            *[F.count_if(is_missing(F.col(f"`{c}`"), text=isinstance(types[c], T.StringType))).alias(f"c{i}")
              for i, c in enumerate(names)]
        )
        stacked = per_column.unpivot([], [f"c{i}" for i in range(len(names))], "_slot", "violations")
        slots = spark.createDataFrame([(f"c{i}", c) for i, c in enumerate(names)], "_slot string, column_key string")
        counts.append(stacked.join(slots, "_slot").select(F.lit(table).alias("table_key"), "column_key", "violations"))
    if valid:
        keyed = spark.createDataFrame(valid, "rule_id bigint, table_key string, column_key string")
        all_counts = reduce(DataFrame.unionByName, counts)
        frames.append(
            keyed.join(all_counts, ["table_key", "column_key"])
            .select("rule_id", "violations", F.lit(None).cast("string").alias("condition"))
        )
    return reduce(DataFrame.unionByName, frames)


def run_null_checks(
    spark: SparkSession, rules: DataFrame, tables: dict[str, DataFrame], environment: str, at
) -> DataFrame:
    """One log row per ``NOT_NULL`` rule (repeated rules each give a row)."""
    null_rules = rules.where(F.col("check_type") == "NOT_NULL")
    return _log_rows(null_rules, null_rule_outcomes(spark, rules, tables), environment, at)


def _missing_counts_sql() -> str:
    from tablewarden.sources.schemas import DECLARED

    parts = []
    for t in CHECKED_TABLES:
        for f in DECLARED[t].fields:
            c = f'"{f.name}"'
            cond = f"{c} IS NULL OR {c} = ''" if isinstance(f.dataType, T.StringType) else f"{c} IS NULL"
            parts.append(f"SELECT '{t}' AS t, '{f.name.lower()}' AS c, count(*) FILTER (WHERE {cond}) AS n FROM {t}")
    return "\nUNION ALL\n".join(parts)


# DuckDB: missing values of every column of the checked tables, joined to the NOT_NULL rules.
NULL_CHECK_RUN_SQL = f"""
WITH cols AS (
{_missing_counts_sql()}
),
r AS (SELECT * FROM check_rules WHERE check_type = 'NOT_NULL'),
o AS (
  SELECT r.rule_id, r.table_name, r.check_type, c.n,
         CASE WHEN r.table_name IS NULL OR r.table_name = '' OR r.column_name IS NULL OR r.column_name = '' THEN 'INVALID_RULE'
              WHEN lower(r.table_name) NOT IN ({", ".join(f"'{t}'" for t in CHECKED_TABLES)}) THEN 'TABLE_OR_VIEW_NOT_FOUND'
              WHEN c.n IS NULL THEN 'UNRESOLVED_COLUMN.WITH_SUGGESTION' END AS condition
  FROM r LEFT JOIN cols c ON lower(r.table_name) = c.t AND lower(r.column_name) = c.c)
SELECT 'test' AS db_environment, table_name, check_type,
       CASE WHEN condition IS NOT NULL THEN 'ERROR' WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS check_result,
       'rule ' || CAST(rule_id AS VARCHAR) || ': ' || coalesce(condition, CAST(n AS VARCHAR) || ' rows') AS error_notes,
       TIMESTAMP '2024-02-01 08:30:15' AS checking_time
FROM o
"""


def null_check_run(spark: SparkSession, root: str) -> DataFrame:
    """Every NOT_NULL rule of the registry run against the four checked tables."""
    return run_null_checks(spark, read(spark, root, "check_rules"), _checked(spark, root, None), RUN_ENVIRONMENT, RUN_AT)


# -- SQL rules -----------------------------------------------------------------------------------
def count_rows(rows: DataFrame) -> int:
    """Number of rows, with every selected value evaluated.

    A plain count would skip the select list and hide its run-time errors.
    """
    named = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    values = [F.to_json(F.struct(f.name)) if isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType, T.VariantType)) else F.col(f.name) for f in named.schema]
    return named.agg(F.count(F.lit(1)), F.max(F.xxhash64(*values))).first()[0]


def count_sql_texts(spark: SparkSession, analyses: list[SqlAnalysis]) -> dict[str, tuple[int | None, str | None]]:
    """Row count or error condition of each text; each runs as a job of its own, several at once."""

    def outcome(a: SqlAnalysis) -> tuple[int | None, str | None]:
        if a.plan is None:
            return None, a.condition
        try:
            return count_rows(a.plan), None
        except Exception as err:  # the failure is the outcome
            return None, condition_of(err)

    with ThreadPoolExecutor(max_workers=8) as pool:
        return dict(zip([a.text for a in analyses], pool.map(outcome, analyses)))


def sql_rule_outcomes(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """``(rule_id, violations, condition)`` of every ``SQL`` rule in ``rules``.

    The four checked tables must be registered as views.  Rule text runs only
    as a subquery, so no statement is ever executed and no table changes.
    """
    wanted = rules.where(F.col("check_type") == "SQL").select("rule_id", "sql_code").collect()
    texts = {r.rule_id: rule_sql_text(r.sql_code) for r in wanted}
    distinct = sorted({t for t in texts.values() if t is not None})
    # Analysis runs on the driver only; the texts are analysed concurrently.
    with ThreadPoolExecutor(max_workers=8) as pool:
        analyses = list(pool.map(lambda t: analyze_sql(spark, t), distinct))
    results = count_sql_texts(spark, analyses)
    outcomes = []
    for rid, text in texts.items():
        if text is None:
            outcomes.append((rid, None, "INVALID_RULE"))
        else:
            n, cond = results[text]
            outcomes.append((rid, n, cond))
    return _outcome_frame(spark, outcomes)


def run_sql_checks(spark: SparkSession, rules: DataFrame, environment: str, at) -> DataFrame:
    """One log row per ``SQL`` rule."""
    sql_rules = rules.where(F.col("check_type") == "SQL")
    return _log_rows(sql_rules, sql_rule_outcomes(spark, rules), environment, at)


def sql_check_run(spark: SparkSession, root: str) -> DataFrame:
    """Every SQL rule of the registry run as a read-only query over the checked tables."""
    register_checked_tables(spark, root)
    return run_sql_checks(spark, read(spark, root, "check_rules"), RUN_ENVIRONMENT, RUN_AT)


# -- whole runs ----------------------------------------------------------------------------------
def run_rules(
    spark: SparkSession, rules: DataFrame, tables: dict[str, DataFrame], environment: str, at
) -> DataFrame:
    """One log row per rule of ``rules``: NOT_NULL, SQL, or ERROR for any other type.

    ``tables`` are the four checked tables as the rules must see them; they
    are registered as views for the SQL rules.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    other = rules.where(~F.coalesce(F.col("check_type").isin("NOT_NULL", "SQL"), F.lit(False)))
    invalid = _log_rows(
        other, _outcome_frame(spark, [(r.rule_id, None, "INVALID_RULE") for r in other.select("rule_id").collect()]),
        environment, at,
    )
    return (
        run_null_checks(spark, rules, tables, environment, at)
        .unionByName(run_sql_checks(spark, rules, environment, at))
        .unionByName(invalid)
    )


def log_before_run(log: DataFrame, environment: str, at) -> DataFrame:
    """The log as the rules of a run see it: without that run's own rows."""
    return log.where(~((F.col("db_environment") == environment) & (F.col("checking_time") == at_literal(at))))


def append_run(store: TableStore, log_name: str, rows: DataFrame) -> DataFrame:
    """Conform a run's rows to the log and append them as one segment.

    ``''`` becomes NULL, widths are checked in UTF-8 bytes, times are floored
    to the second.  If any row does not fit, nothing is appended.
    """
    accepted, rejected = conform_runs(rows, WIDTHS["check_status"], ["db_environment", "checking_time"], ["checking_time"])
    bad = rejected.select("error_notes", "offending_columns").limit(5).collect()
    if bad:
        raise ValueError(f"run rejected, values wider than declared: {[tuple(b) for b in bad]}")
    return store.append(log_name, accepted)


def append_status(results: DataFrame, store: TableStore, name: str = "check_status") -> DataFrame:
    """Conform check results and append them to the log ``name``; nothing is written if any row is rejected."""
    return append_run(store, name, results.select(*LOG_COLUMNS))


def execute_run(
    spark: SparkSession, root: str, store: TableStore, log_name: str, environment: str, at, rules: DataFrame | None = None
) -> DataFrame:
    """Run ``rules`` (default: the whole registry) and append the run to the log."""
    rules = rules if rules is not None else read(spark, root, "check_rules")
    tables = _checked(spark, root, None)
    tables["check_status"] = log_before_run(store.read(log_name), environment, at)
    rows = run_rules(spark, rules, tables, environment, at)
    # The outcomes are computed once, before appending, so that the SQL rules
    # read the log as it was before the run.
    materialized = spark.createDataFrame(rows.collect(), rows.schema)
    return append_run(store, log_name, materialized)


def open_log(spark: SparkSession, root: str, label: str) -> tuple[TableStore, str]:
    """A log table in a fresh store whose first version is the warehouse's log."""
    store = new_store(spark, label)
    store.adopt("check_status", warehouse_link(root).path("check_status"), CHECK_STATUS, WIDTHS["check_status"])
    return store, "check_status"


def check_run(spark: SparkSession, root: str) -> DataFrame:
    """Read the registry, run every rule and append the run to the log; returns the run's rows."""
    store, log = open_log(spark, root, "check-run")
    return execute_run(spark, root, store, log, RUN_ENVIRONMENT, RUN_AT)


def resume_run(
    spark: SparkSession, root: str, store: TableStore, log_name: str, environment: str, at
) -> DataFrame:
    """Finish an interrupted run: run only the rules the log lacks for ``(environment, at)``.

    Done rules are recognised by ``rule <id>:`` at the start of their notes.
    Returns every log row of the run.  Repeating the restart appends nothing.
    """
    log = store.read(log_name)
    this_run = (F.col("db_environment") == environment) & (F.col("checking_time") == at_literal(at))
    done = log.where(this_run).select(rule_id_of("error_notes").alias("rule_id")).where(F.col("rule_id").isNotNull())
    rules = read(spark, root, "check_rules")
    remaining = rules.join(done.distinct(), "rule_id", "left_anti")
    if remaining.limit(1).count():
        execute_run(spark, root, store, log_name, environment, at, rules=remaining)
    return store.read(log_name).where(this_run)


# -- the rows behind the counts ------------------------------------------------------------------------
_VIOLATION = T.StructType([T.StructField("rule_id", T.LongType()), T.StructField("table_name", T.StringType()), T.StructField("record", T.StringType())])
_WHOLE_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _recorded(rows: DataFrame, broken: Column) -> DataFrame:
    """A row for each of ``rows`` and rule that it breaks, with the whole row as JSON."""
    names = [f"c{i}" for i in range(len(rows.columns))]
    record = F.to_json(F.struct(*[F.col(n).alias(c) for n, c in zip(names, rows.columns)]), _WHOLE_TIMES)
    return rows.toDF(*names).select(F.explode(broken).alias("_rule"), record.alias("record")).select("_rule.rule_id", "_rule.table_name", "record")


def _rule_key(rule_id: int, table_name: str | None) -> Column:
    return F.struct(F.lit(rule_id).cast("bigint").alias("rule_id"), F.lit(table_name).cast("string").alias("table_name"))


def violation_rows(rules: DataFrame, tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """``rule_id, table_name, record``: every row that breaks a rule, as JSON, repeats kept.

    All NOT_NULL rules of a table are tested in one scan of it.  Each distinct SQL text runs once and
    writes its rows to ``store`` as a segment, whole or not at all, so a rule that fails
    at run time leaves no rows and doesn't stop the others.  Rows never reach the driver.
    """
    spark = rules.sparkSession
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    store.create_table("violations", _VIOLATION)
    by_lower = {name.lower(): df for name, df in tables.items()}
    wanted = rules.where(F.col("check_type").isin("NOT_NULL", "SQL")).select("rule_id", "table_name", "check_type", "column_name", "sql_code").collect()
    missing: dict[str, list[Column]] = {}
    texts: dict[str, list[Column]] = {}
    for r in wanted:
        if r.check_type == "SQL":
            text = rule_sql_text(r.sql_code)
            if text is not None:
                texts.setdefault(text, []).append(_rule_key(r.rule_id, r.table_name))
        elif r.table_name and r.column_name and r.table_name.lower() in by_lower:
            fields = by_lower[r.table_name.lower()].schema.fields
            at = next((i for i, f in enumerate(fields) if f.name.lower() == r.column_name.lower()), None)
            if at is not None:
                test = is_missing(f"c{at}", text=isinstance(fields[at].dataType, T.StringType))
                missing.setdefault(r.table_name.lower(), []).append(F.when(test, _rule_key(r.rule_id, r.table_name)))
    jobs = [(by_lower[t], F.filter(F.array(*found), lambda x: x.isNotNull())) for t, found in missing.items()]

    def write(job: tuple[DataFrame, Column]) -> None:
        store.append("violations", _recorded(*job))

    def write_text(text: str) -> None:
        plan = analyze_sql(spark, text).plan
        if plan is not None:
            try:
                write((plan, F.array(*texts[text])))
            except PySparkException:  # the rule ends in an error, which has no rows
                pass

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(write, jobs))
        list(pool.map(write_text, sorted(texts)))
    return store.read("violations")


def check_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows behind every failing rule of the registry."""
    return violation_rows(read(spark, root, "check_rules"), _checked(spark, root, None), new_store(spark, "violations"))
