"""Reports over the check log (``check_status``).

A *check* is an environment as stored plus the rule id read from the notes
(``rule <id>: ...``).  Jobs that follow a check through time remove exact
repeated rows first (a restarted append can log a run twice).  Every
aggregation here is a hash aggregation with a map-side partial step; the
window jobs (streaks, flapping) partition by check, whose size is the number
of runs of one rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewarden.functions.notes import parse_notes, rule_id_of
from tablewarden.functions.text import byte_length, lower_trim, upper_trim
from tablewarden.functions.times import floor_to_second, micros_between
from tablewarden.operators.conform import conform_runs, mark_fitting
from tablewarden.operators.dedup import distinct_rows, latest_per_key
from tablewarden.operators.ordered import sequence_within_key
from tablewarden.plans.checks import at_literal
from tablewarden.plans.common import new_store, read
from tablewarden.sources.schemas import CHECK_STATUS, WIDTHS

_ORDER_OF_LATEST = ["checking_time", "check_result", "error_notes", "table_name", "check_type"]


def with_rule_id(log: DataFrame) -> DataFrame:
    return log.withColumn("rule_id", rule_id_of("error_notes"))


def latest_per_check(log: DataFrame, environment=None) -> DataFrame:
    """Per check, its latest row: greatest checking_time, then check_result, then notes.

    ``environment`` (a column) replaces the stored environment as the check's
    first key when given.
    """
    env = F.col("db_environment") if environment is None else environment
    rows = with_rule_id(distinct_rows(log)).where(F.col("rule_id").isNotNull()).withColumn("_env", env)
    latest = latest_per_key(rows, ["_env", "rule_id"], _ORDER_OF_LATEST)
    return latest


def check_status_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest result of every check per environment as stored."""
    latest = latest_per_check(read(spark, root, "check_status"))
    return latest.select(
        "db_environment", "rule_id", "table_name", "check_type", "check_result", "error_notes", "checking_time"
    )


CHECK_STATUS_LATEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM check_status),
k AS (SELECT *, TRY_CAST(regexp_extract(error_notes, '^rule ([0-9]+):', 1) AS BIGINT) AS rule_id FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY db_environment, rule_id
        ORDER BY checking_time DESC, check_result DESC NULLS LAST, error_notes DESC NULLS LAST,
                 table_name DESC NULLS LAST, check_type DESC NULLS LAST) AS rn
      FROM k WHERE rule_id IS NOT NULL)
SELECT db_environment, rule_id, table_name, check_type, check_result, error_notes, checking_time FROM r WHERE rn = 1
"""


def check_status_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The log without rows appended twice, published as a new version."""
    store = new_store(spark, "log-dedup")
    return store.publish("check_status", distinct_rows(read(spark, root, "check_status")), widths=WIDTHS["check_status"])


CHECK_STATUS_DEDUP_SQL = "SELECT DISTINCT * FROM check_status"


def failure_trend(log: DataFrame) -> DataFrame:
    """Daily passing, failing and erroring checks per environment and table."""
    result = upper_trim("check_result")
    return (
        distinct_rows(log)
        .groupBy("db_environment", "table_name", F.to_date("checking_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.count_if(result == "PASS").alias("passed"),
            F.count_if(result == "FAIL").alias("failed"),
            F.count_if(result == "ERROR").alias("errored"),
        )
        .withColumn("fail_rate", F.col("failed") / F.col("checks"))
    )


def check_failure_trend(spark: SparkSession, root: str) -> DataFrame:
    return failure_trend(read(spark, root, "check_status"))


CHECK_FAILURE_TREND_SQL = """
SELECT db_environment, table_name, CAST(checking_time AS DATE) AS day, count(*) AS checks,
       count(*) FILTER (WHERE upper(trim(check_result)) = 'PASS') AS passed,
       count(*) FILTER (WHERE upper(trim(check_result)) = 'FAIL') AS failed,
       count(*) FILTER (WHERE upper(trim(check_result)) = 'ERROR') AS errored,
       (count(*) FILTER (WHERE upper(trim(check_result)) = 'FAIL')) / count(*) AS fail_rate
FROM (SELECT DISTINCT * FROM check_status) GROUP BY 1, 2, 3
"""


def fail_streaks(log: DataFrame) -> DataFrame:
    """Maximal runs of consecutive FAIL results of each check (gaps and islands).

    Positions and running failure counts come from
    :func:`sequence_within_key`, so a check with very many runs is spread
    over several tasks.
    """
    rows = with_rule_id(distinct_rows(log)).where(F.col("rule_id").isNotNull())
    rows = rows.withColumn("_fail", F.coalesce(upper_trim("check_result") == "FAIL", F.lit(False)).cast("int"))
    order = ["checking_time", "check_result", "error_notes", "table_name", "check_type"]
    seq = sequence_within_key(rows, ["db_environment", "rule_id"], order, running=["_fail"])
    # Within a streak, position minus the running count of failures is constant.
    return (
        seq.where(F.col("_fail") == 1)
        .groupBy("db_environment", "rule_id", (F.col("_pos") - F.col("_run__fail")).alias("_island"))
        .agg(
            F.min("checking_time").alias("streak_start"),
            F.max("checking_time").alias("streak_end"),
            F.count(F.lit(1)).alias("runs"),
            F.max(F.col("_pos") == F.col("_rows")).alias("open"),
        )
        .drop("_island")
    )


def check_fail_streaks(spark: SparkSession, root: str) -> DataFrame:
    return fail_streaks(read(spark, root, "check_status"))


CHECK_FAIL_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM check_status),
k AS (SELECT *, TRY_CAST(regexp_extract(error_notes, '^rule ([0-9]+):', 1) AS BIGINT) AS rule_id,
             coalesce(upper(trim(check_result)) = 'FAIL', false) AS f FROM d),
s AS (SELECT *,
        row_number() OVER (PARTITION BY db_environment, rule_id ORDER BY checking_time, check_result NULLS FIRST,
                           error_notes NULLS FIRST, table_name NULLS FIRST, check_type NULLS FIRST) AS pos,
        sum(CASE WHEN f THEN 1 ELSE 0 END) OVER (PARTITION BY db_environment, rule_id ORDER BY checking_time,
                           check_result NULLS FIRST, error_notes NULLS FIRST, table_name NULLS FIRST, check_type NULLS FIRST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fails,
        count(*) OVER (PARTITION BY db_environment, rule_id) AS n
      FROM k WHERE rule_id IS NOT NULL)
SELECT db_environment, rule_id, min(checking_time) AS streak_start, max(checking_time) AS streak_end,
       count(*) AS runs, max(pos) = max(n) AS open
FROM s WHERE f GROUP BY db_environment, rule_id, pos - fails
"""


def flapping(log: DataFrame, min_runs: int = 10, min_flip_rate: float = 0.3) -> DataFrame:
    """Checks whose normalized result changes between consecutive runs too often."""
    rows = (
        with_rule_id(distinct_rows(log))
        .where(F.col("rule_id").isNotNull() & F.col("check_result").isNotNull())
        .withColumn("_r", upper_trim("check_result"))
    )
    order = ["checking_time", "_r", "error_notes", "table_name", "check_type"]
    seq = sequence_within_key(rows, ["db_environment", "rule_id"], order, lag=["_r"])
    stats = seq.groupBy("db_environment", "rule_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("_lag__r") != F.col("_r")).alias("changes")
    )
    stats = stats.withColumn("flip_rate", F.when(F.col("runs") > 1, F.col("changes") / (F.col("runs") - 1)))
    return stats.where((F.col("runs") >= min_runs) & (F.col("flip_rate") >= min_flip_rate))


def check_flapping(spark: SparkSession, root: str) -> DataFrame:
    return flapping(read(spark, root, "check_status"))


CHECK_FLAPPING_SQL = """
WITH d AS (SELECT DISTINCT * FROM check_status),
k AS (SELECT *, TRY_CAST(regexp_extract(error_notes, '^rule ([0-9]+):', 1) AS BIGINT) AS rule_id,
             upper(trim(check_result)) AS r FROM d WHERE check_result IS NOT NULL),
s AS (SELECT db_environment, rule_id, r,
             lag(r) OVER (PARTITION BY db_environment, rule_id ORDER BY checking_time, r NULLS FIRST,
                          error_notes NULLS FIRST, table_name NULLS FIRST, check_type NULLS FIRST) AS p
      FROM k WHERE rule_id IS NOT NULL),
g AS (SELECT db_environment, rule_id, count(*) AS runs, count(*) FILTER (WHERE p <> r) AS changes FROM s GROUP BY 1, 2)
SELECT db_environment, rule_id, runs, changes, changes / (runs - 1) AS flip_rate
FROM g WHERE runs >= 10 AND changes / (runs - 1) >= 0.3
"""


def notes_fields(log: DataFrame) -> DataFrame:
    """The typed fields of every log row's notes."""
    p = parse_notes("error_notes")
    return log.select(
        "db_environment", "checking_time", "check_result",
        p["rule_id"].alias("rule_id"), p["violations"].alias("violations"),
        p["error_condition"].alias("error_condition"), p["detail"].alias("detail"),
    )


def error_notes_parse(spark: SparkSession, root: str) -> DataFrame:
    return notes_fields(read(spark, root, "check_status"))


ERROR_NOTES_PARSE_SQL = """
WITH p AS (
  SELECT db_environment, checking_time, check_result, error_notes,
         regexp_matches(error_notes, '^rule [0-9]+: ') AS ok,
         regexp_extract(error_notes, '^rule [0-9]+: ((?s).*)$', 1) AS rest
  FROM check_status),
q AS (SELECT *, CASE WHEN strpos(rest, ' | ') > 0 THEN substr(rest, 1, strpos(rest, ' | ') - 1) ELSE rest END AS head FROM p)
SELECT db_environment, checking_time, check_result,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(error_notes, '^rule ([0-9]+):', 1) AS BIGINT) END AS rule_id,
       CASE WHEN ok AND regexp_matches(head, '^[0-9]+ rows$') THEN TRY_CAST(regexp_extract(head, '^([0-9]+) rows$', 1) AS BIGINT) END AS violations,
       CASE WHEN ok AND NOT regexp_matches(head, '^[0-9]+ rows$') THEN head END AS error_condition,
       CASE WHEN ok AND strpos(rest, ' | ') > 0 THEN substr(rest, strpos(rest, ' | ') + 3) END AS detail
FROM q
"""


def result_diff(log: DataFrame, left: str = "prod", right: str = "uat") -> DataFrame:
    """Rules whose latest normalized result differs between two environments."""
    latest = latest_per_check(log, environment=lower_trim("db_environment"))
    latest = latest.select("_env", "rule_id", upper_trim("check_result").alias("result"), "checking_time")
    a = latest.where(F.col("_env") == left).select("rule_id", F.col("result").alias(f"{left}_result"), F.col("checking_time").alias(f"{left}_time"))
    b = latest.where(F.col("_env") == right).select("rule_id", F.col("result").alias(f"{right}_result"), F.col("checking_time").alias(f"{right}_time"))
    return a.join(b, "rule_id").where(~F.col(f"{left}_result").eqNullSafe(F.col(f"{right}_result")))


def environment_result_diff(spark: SparkSession, root: str) -> DataFrame:
    return result_diff(read(spark, root, "check_status"))


ENVIRONMENT_RESULT_DIFF_SQL = """
WITH d AS (SELECT DISTINCT * FROM check_status),
k AS (SELECT *, lower(trim(db_environment)) AS env,
             TRY_CAST(regexp_extract(error_notes, '^rule ([0-9]+):', 1) AS BIGINT) AS rule_id FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY env, rule_id ORDER BY checking_time DESC, check_result DESC NULLS LAST,
             error_notes DESC NULLS LAST, table_name DESC NULLS LAST, check_type DESC NULLS LAST,
             db_environment DESC NULLS LAST) AS rn FROM k WHERE rule_id IS NOT NULL),
l AS (SELECT env, rule_id, upper(trim(check_result)) AS result, checking_time FROM r WHERE rn = 1)
SELECT p.rule_id, p.result AS prod_result, p.checking_time AS prod_time, u.result AS uat_result, u.checking_time AS uat_time
FROM l p JOIN l u ON p.rule_id = u.rule_id
WHERE p.env = 'prod' AND u.env = 'uat' AND p.result IS DISTINCT FROM u.result
"""


def stale(rules: DataFrame, log: DataFrame, at, days: int = 90) -> DataFrame:
    """Rules with no logged result in ``(at - days, at]``, with their last check time."""
    at_ts = at_literal(at)
    since = at_ts - F.make_dt_interval(F.lit(days))
    per_rule = (
        log.select(rule_id_of("error_notes").alias("rule_id"), "checking_time")
        .where(F.col("rule_id").isNotNull())
        .groupBy("rule_id")
        .agg(
            F.max("checking_time").alias("last_checked"),
            F.max(((F.col("checking_time") > since) & (F.col("checking_time") <= at_ts)).cast("int")).alias("_fresh"),
        )
    )
    return (
        rules.join(per_rule, "rule_id", "left")
        .where(F.coalesce(F.col("_fresh"), F.lit(0)) == 0)
        .select("rule_id", "table_name", "check_type", "last_checked")
    )


def stale_rules(spark: SparkSession, root: str) -> DataFrame:
    return stale(read(spark, root, "check_rules"), read(spark, root, "check_status"), "2024-12-31 23:59:59", 90)


STALE_RULES_SQL = """
WITH l AS (SELECT TRY_CAST(regexp_extract(error_notes, '^rule ([0-9]+):', 1) AS BIGINT) AS rule_id, checking_time FROM check_status),
p AS (SELECT rule_id, max(checking_time) AS last_checked,
             max(CASE WHEN checking_time > TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 90 DAY
                       AND checking_time <= TIMESTAMP '2024-12-31 23:59:59' THEN 1 ELSE 0 END) AS fresh
      FROM l WHERE rule_id IS NOT NULL GROUP BY rule_id)
SELECT r.rule_id, r.table_name, r.check_type, p.last_checked
FROM check_rules r LEFT JOIN p ON r.rule_id = p.rule_id WHERE coalesce(p.fresh, 0) = 0
"""


def error_summary(log: DataFrame) -> DataFrame:
    """Erroring checks per table and error condition."""
    errors = distinct_rows(log).where(upper_trim("check_result") == "ERROR")
    p = parse_notes("error_notes")
    return (
        errors.select("table_name", p["error_condition"].alias("condition"), p["rule_id"].alias("rule_id"), "checking_time")
        .groupBy("table_name", "condition")
        .agg(
            F.count(F.lit(1)).alias("errors"),
            F.count_distinct("rule_id").alias("rules"),
            F.min("checking_time").alias("first_seen"),
            F.max("checking_time").alias("last_seen"),
        )
    )


def error_condition_summary(spark: SparkSession, root: str) -> DataFrame:
    return error_summary(read(spark, root, "check_status"))


ERROR_CONDITION_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM check_status WHERE upper(trim(check_result)) = 'ERROR'),
p AS (SELECT table_name, checking_time, error_notes, regexp_matches(error_notes, '^rule [0-9]+: ') AS ok,
             regexp_extract(error_notes, '^rule [0-9]+: ((?s).*)$', 1) AS rest FROM e),
q AS (SELECT *, CASE WHEN strpos(rest, ' | ') > 0 THEN substr(rest, 1, strpos(rest, ' | ') - 1) ELSE rest END AS head FROM p)
SELECT table_name, CASE WHEN ok AND NOT regexp_matches(head, '^[0-9]+ rows$') THEN head END AS condition,
       count(*) AS errors,
       count(DISTINCT CASE WHEN ok THEN TRY_CAST(regexp_extract(error_notes, '^rule ([0-9]+):', 1) AS BIGINT) END) AS rules,
       min(checking_time) AS first_seen, max(checking_time) AS last_seen
FROM q GROUP BY 1, 2
"""


def archive_folders(log: DataFrame) -> DataFrame:
    """The log with ``env`` and ``month``, the names of its archive folders."""
    env = lower_trim("db_environment")
    return log.withColumn("env", F.when(env.isNull() | (env == ""), F.lit("unknown")).otherwise(env)).withColumn(
        "month", F.date_format("checking_time", "yyyy-MM")
    )


def write_archive(log: DataFrame, path: str) -> None:
    """Write the log under ``path/env=<env>/month=<yyyy-MM>``.

    Only the folders present in ``log`` are replaced; others stay.  Rows are
    range-partitioned by folder and time, so each task writes a contiguous
    slice of few folders, and a folder holding a third of the log is split
    over several tasks instead of one.
    """
    (
        archive_folders(log)
        .repartitionByRange("env", "month", "checking_time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("env", "month")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(CHECK_STATUS.fields + [T.StructField("env", T.StringType()), T.StructField("month", T.StringType())])
    return spark.read.schema(schema).parquet(path)


def check_status_archive(spark: SparkSession, root: str) -> DataFrame:
    from tablewarden.session import fresh_dir

    path = fresh_dir(spark, "log-archive")
    write_archive(read(spark, root, "check_status"), path)
    return read_archive(spark, path)


CHECK_STATUS_ARCHIVE_SQL = """
SELECT *, CASE WHEN trim(db_environment) IS NULL OR trim(db_environment) = '' THEN 'unknown'
               ELSE lower(trim(db_environment)) END AS env,
       strftime(checking_time, '%Y-%m') AS month
FROM check_status
"""


def health(log: DataFrame) -> DataFrame:
    """Latest results per environment and table as a health score."""
    latest = latest_per_check(log).withColumn("_r", upper_trim("check_result"))
    return (
        latest.groupBy("db_environment", "table_name")
        .agg(
            F.count(F.lit(1)).alias("rules"),
            F.count_if(F.col("_r") == "PASS").alias("passing"),
            F.count_if(F.col("_r") == "FAIL").alias("failing"),
            F.count_if(F.col("_r") == "ERROR").alias("erroring"),
            F.max("checking_time").alias("last_checked"),
        )
        .withColumn("health", F.col("passing") / F.col("rules"))
        .select("db_environment", "table_name", "rules", "passing", "failing", "erroring", "health", "last_checked")
    )


def table_health_summary(spark: SparkSession, root: str) -> DataFrame:
    return health(read(spark, root, "check_status"))


TABLE_HEALTH_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM check_status),
k AS (SELECT *, TRY_CAST(regexp_extract(error_notes, '^rule ([0-9]+):', 1) AS BIGINT) AS rule_id FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY db_environment, rule_id ORDER BY checking_time DESC,
             check_result DESC NULLS LAST, error_notes DESC NULLS LAST, table_name DESC NULLS LAST,
             check_type DESC NULLS LAST) AS rn FROM k WHERE rule_id IS NOT NULL)
SELECT db_environment, table_name, count(*) AS rules,
       count(*) FILTER (WHERE upper(trim(check_result)) = 'PASS') AS passing,
       count(*) FILTER (WHERE upper(trim(check_result)) = 'FAIL') AS failing,
       count(*) FILTER (WHERE upper(trim(check_result)) = 'ERROR') AS erroring,
       (count(*) FILTER (WHERE upper(trim(check_result)) = 'PASS')) / count(*) AS health,
       max(checking_time) AS last_checked
FROM r WHERE rn = 1 GROUP BY 1, 2
"""


# -- conforming and appending -------------------------------------------------------------------
def conform_status_text(spark: SparkSession, root: str) -> DataFrame:
    """Every log row with ``accepted``: all its text fits the declared byte widths.

    Accepted and rejected rows are delivered to a folder each, in one pass over the log.
    """
    from tablewarden.session import fresh_dir

    path = fresh_dir(spark, "conformed-log")
    marked = mark_fitting(read(spark, root, "check_status"), WIDTHS["check_status"], unit="byte")
    marked.write.partitionBy("accepted").parquet(path)
    return spark.read.schema(marked.schema).parquet(path)


CONFORM_STATUS_TEXT_SQL = """
WITH f AS (SELECT *, coalesce(strlen(db_environment) <= 200, true) AND coalesce(strlen(table_name) <= 200, true)
                  AND coalesce(strlen(check_type) <= 200, true) AND coalesce(strlen(check_result) <= 200, true)
                  AND coalesce(strlen(error_notes) <= 1000, true) AS accepted FROM check_status)
SELECT CASE WHEN accepted THEN nullif(db_environment, '') ELSE db_environment END AS db_environment,
       CASE WHEN accepted THEN nullif(table_name, '') ELSE table_name END AS table_name,
       CASE WHEN accepted THEN nullif(check_type, '') ELSE check_type END AS check_type,
       CASE WHEN accepted THEN nullif(check_result, '') ELSE check_result END AS check_result,
       CASE WHEN accepted THEN nullif(error_notes, '') ELSE error_notes END AS error_notes,
       checking_time, accepted
FROM f
"""


def conform_status_times(spark: SparkSession, root: str) -> DataFrame:
    """Report event times as the log's DATE: zone-less, floored to the second."""
    events = read(spark, root, "report_status")
    return events.select("status_id", floor_to_second("status_time").alias("status_time"), floor_to_second("received_at").alias("received_at"))


CONFORM_STATUS_TIMES_SQL = """
SELECT status_id, date_trunc('second', status_time) AS status_time, date_trunc('second', received_at) AS received_at
FROM report_status
"""


def append_results(store, log_name: str, incoming: DataFrame, quarantine_name: str | None = None) -> DataFrame:
    """Append incoming results to the log run by run, each run whole or not at all.

    A run (one environment and time) with any value wider than declared is
    quarantined whole with its offending columns; accepted runs are conformed
    and appended together as one segment.  Returns the accepted rows.
    """
    accepted, rejected = conform_runs(
        incoming.select(*[f.name for f in CHECK_STATUS.fields]), WIDTHS["check_status"],
        ["db_environment", "checking_time"], ["checking_time"],
    )
    if quarantine_name:
        if not store.exists(quarantine_name):
            store.create_table(quarantine_name, rejected.schema)
        store.append(quarantine_name, rejected)
    return store.append(log_name, accepted)


def check_status_append(spark: SparkSession, root: str) -> DataFrame:
    """The log's rows appended as incoming runs to an empty log, read back."""
    store = new_store(spark, "log-append")
    store.create_table("check_status", CHECK_STATUS, WIDTHS["check_status"])
    append_results(store, "check_status", read(spark, root, "check_status"), quarantine_name="check_status_rejected")
    return store.read("check_status")


CHECK_STATUS_APPEND_SQL = """
WITH bad AS (
  SELECT DISTINCT db_environment, checking_time FROM check_status
  WHERE strlen(db_environment) > 200 OR strlen(table_name) > 200 OR strlen(check_type) > 200
     OR strlen(check_result) > 200 OR strlen(error_notes) > 1000)
SELECT nullif(db_environment, '') AS db_environment, nullif(table_name, '') AS table_name,
       nullif(check_type, '') AS check_type, nullif(check_result, '') AS check_result,
       nullif(error_notes, '') AS error_notes, date_trunc('second', checking_time) AS checking_time
FROM check_status s
WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.db_environment IS NOT DISTINCT FROM s.db_environment
                  AND b.checking_time = s.checking_time)
"""


def width_violations(tables: dict[str, DataFrame], widths: dict[str, dict[str, int]]) -> DataFrame:
    """Values wider than declared, by bytes and by characters; one scan per table."""
    frames = []
    for table, cols in widths.items():
        df = tables[table]
        names = [c for c in df.columns if c in cols]
        agg = df.agg(
            *[F.struct(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(cols[c]).alias("width"),
                F.count_if(byte_length(c) > cols[c]).alias("over_bytes"),
                F.count_if(F.char_length(c) > cols[c]).alias("over_chars"),
                F.max(byte_length(c)).cast("int").alias("max_bytes"),
            ).alias(f"s{i}") for i, c in enumerate(names)]
        )
        frames.append(agg.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(names))])).alias("s")).select("s.*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_width_violations(spark: SparkSession, root: str) -> DataFrame:
    tables = {t: read(spark, root, t) for t in WIDTHS}
    return width_violations(tables, WIDTHS)


# One SELECT per declared width, in DuckDB (strlen counts bytes, length characters).
COLUMN_WIDTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {w} AS width, "
    f"count(*) FILTER (WHERE strlen({c}) > {w}) AS over_bytes, count(*) FILTER (WHERE length({c}) > {w}) AS over_chars, "
    f"CAST(max(strlen({c})) AS INTEGER) AS max_bytes FROM {t}"
    for t, cols in WIDTHS.items() for c, w in cols.items()
)


# -- learned baselines -------------------------------------------------------------------------
def violation_anomalies(log: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Runs whose violation count is far from the rule's usual counts.

    Per check (environment trimmed and lower-cased, rule id) the baseline is
    the median and the median absolute deviation of its logged violation
    counts (approximate percentiles, bounded memory per check).  A run is
    abnormal when its robust score ``|n - median| / (1.4826 * MAD)`` exceeds
    ``threshold``; with a MAD of 0 any count other than the median is
    abnormal.  ``runs`` tells how many counted runs a baseline rests on.
    """
    p = parse_notes("error_notes")
    runs = (
        distinct_rows(log)
        .select(lower_trim("db_environment").alias("environment"), p["rule_id"].alias("rule_id"),
                p["violations"].alias("violations"), "checking_time")
        .where(F.col("rule_id").isNotNull() & F.col("violations").isNotNull())
        .groupBy("environment", "rule_id", "checking_time")
        .agg(F.max("violations").alias("violations"))
    )
    key = ["environment", "rule_id"]
    base = runs.groupBy(*key).agg(
        F.count(F.lit(1)).alias("runs"), F.percentile_approx("violations", 0.5, 10000).alias("median_violations")
    )
    dev = runs.join(base, key).withColumn("_dev", F.abs(F.col("violations") - F.col("median_violations")))
    mad = dev.groupBy(*key).agg(F.percentile_approx("_dev", 0.5, 10000).alias("mad"))
    scored = dev.join(mad, key).withColumn(
        "score",
        F.when(F.col("mad") > 0, (F.col("violations") - F.col("median_violations")) / (F.lit(1.4826) * F.col("mad")))
        .when(F.col("_dev") > 0, F.lit(float("inf")) * F.signum(F.col("violations") - F.col("median_violations")))
        .otherwise(F.lit(0.0)),
    )
    return scored.where(F.abs("score") > threshold).select(
        "environment", "rule_id", "checking_time", "violations", "runs", "median_violations", "mad", "score"
    )


def check_violation_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return violation_anomalies(read(spark, root, "check_status"))


# -- time taken ----------------------------------------------------------------------------------
def rule_durations(attempts: DataFrame) -> DataFrame:
    """Time each rule took in each check run, and its share of the run.

    An attempt without an end, or with an end before its start, is ``untimed``.
    Repeated deliveries of an attempt count once.
    """
    run = ["db_environment", "checking_time"]
    length = F.when(F.col("ended_at") >= F.col("started_at"), micros_between("started_at", "ended_at"))
    rules = attempts.dropDuplicates(["attempt_id"]).withColumn("_us", length).groupBy(*run, "rule_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("_us").isNull()).alias("untimed"), F.sum("_us").alias("_us")
    )
    # A run has one row for each registry rule here, so its window is small.
    total = F.sum("_us").over(Window.partitionBy(*run))
    return rules.select(*run, "rule_id", "attempts", "untimed", (F.col("_us") / 1_000_000).alias("seconds"),
                        F.when(total > 0, F.col("_us") / total).alias("share"))


def check_run_duration(spark: SparkSession, root: str) -> DataFrame:
    """Time and share of each rule in each check run, to find the rules that dominate it."""
    return rule_durations(read(spark, root, "check_run_log"))


CHECK_RUN_DURATION_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) *, CASE WHEN ended_at >= started_at THEN epoch_us(ended_at) - epoch_us(started_at) END AS us
           FROM check_run_log),
r AS (SELECT db_environment, checking_time, rule_id, count(*) AS attempts, count(*) FILTER (WHERE us IS NULL) AS untimed, sum(us) AS us
      FROM a GROUP BY 1, 2, 3)
SELECT db_environment, checking_time, rule_id, attempts, untimed, CAST(us AS DOUBLE) / 1000000 AS seconds,
       CAST(us AS DOUBLE) / nullif(sum(us) OVER (PARTITION BY db_environment, checking_time), 0) AS share
FROM r
"""
