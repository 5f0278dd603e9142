"""Jobs over report run status events (``report_status``).

Events are delivered at least once: rows sharing a ``status_id`` are exact
copies, so each job first keeps one row per ``status_id`` (a hash
aggregation that drops copies map-side).  Status and environment values are
compared trimmed and upper-cased.  Per-run results reduce the events of a
run with ``max``/``min`` over structs (first field decides, later fields
break ties), which keeps the reduction a partial aggregate rather than a
window over the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.text import lower_trim, upper_trim
from tablewarden.functions.times import micros_between, seconds_between
from tablewarden.operators.asof import latest_earlier
from tablewarden.operators.ordered import median_within_key, sequence_within_key
from tablewarden.plans.common import new_store, read


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per status_id, status normalized as ``_status``."""
    return events.dropDuplicates(["status_id"]).withColumn("_status", upper_trim("status"))


def report_status_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each status event, published as a new version."""
    store = new_store(spark, "report-dedup")
    return store.publish("report_status", read(spark, root, "report_status").dropDuplicates(["status_id"]))


REPORT_STATUS_DEDUP_SQL = "SELECT DISTINCT * FROM report_status"


def latest_status(events: DataFrame) -> DataFrame:
    """Per run, the event with the greatest status_time (ties: greatest status_id)."""
    ev = distinct_events(events)
    latest = F.max(F.struct("status_time", "status_id", "_status", "db_environment"))
    return ev.groupBy("run_id").agg(latest.alias("_l"), F.max("report_code").alias("report_code"), F.count(F.lit(1)).alias("events")).select(
        "run_id", "report_code", F.col("_l._status").alias("status"),
        F.col("_l.status_time").alias("status_time"), F.col("_l.db_environment").alias("db_environment"), "events",
    )


def report_latest_status(spark: SparkSession, root: str) -> DataFrame:
    return latest_status(read(spark, root, "report_status"))


REPORT_LATEST_STATUS_SQL = """
WITH e AS (SELECT DISTINCT * FROM report_status),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY status_time DESC, status_id DESC) rn,
             count(*) OVER (PARTITION BY run_id) AS events, max(report_code) OVER (PARTITION BY run_id) AS run_code FROM e)
SELECT run_id, run_code AS report_code, upper(trim(status)) AS status, status_time, db_environment, events FROM r WHERE rn = 1
"""


def run_summary(events: DataFrame) -> DataFrame:
    """Per run: its report code, first event, first RUNNING event and end event (earliest SUCCESS/FAILED).

    A run's report code is the greatest non-NULL code of its events.  Ties
    on time go to the greatest status_id: a struct of ``(time, -status_id)``
    takes the minimum.
    """
    ev = distinct_events(events)
    packed = F.struct(
        F.col("status_time").alias("t"), (-F.col("status_id")).alias("k"), F.col("_status").alias("s"),
        F.col("db_environment").alias("env"), F.col("rows_loaded").alias("rows"), F.col("report_code").alias("code"),
        F.col("message").alias("msg"),
    )

    def first_of(cond):
        return F.min(F.when(cond, packed))

    return ev.groupBy("run_id").agg(
        F.max("report_code").alias("run_code"),
        first_of(F.lit(True)).alias("first"),
        first_of(F.col("_status") == "RUNNING").alias("running"),
        first_of(F.col("_status").isin("SUCCESS", "FAILED")).alias("end"),
        first_of(F.col("_status") == "SUCCESS").alias("success"),
        first_of(F.col("_status") == "FAILED").alias("failed"),
    )


def run_durations(events: DataFrame) -> DataFrame:
    """Duration of each run from its earliest RUNNING to its end event, negative kept."""
    s = run_summary(events).where(F.col("running").isNotNull() & F.col("end").isNotNull())
    return s.select(
        "run_id", F.col("run_code").alias("report_code"), F.col("end.s").alias("outcome"),
        F.col("running.t").alias("started_at"), F.col("end.t").alias("ended_at"),
        seconds_between(F.col("running.t"), F.col("end.t")).alias("duration_seconds"),
    )


def report_run_durations(spark: SparkSession, root: str) -> DataFrame:
    return run_durations(read(spark, root, "report_status"))


REPORT_RUN_DURATIONS_SQL = """
WITH e AS (SELECT * EXCLUDE (report_code), max(report_code) OVER (PARTITION BY run_id) AS report_code
           FROM (SELECT DISTINCT *, upper(trim(status)) AS s FROM report_status)),
st AS (SELECT run_id, min(status_time) AS started_at FROM e WHERE s = 'RUNNING' GROUP BY run_id),
en AS (SELECT * FROM (SELECT run_id, report_code, s AS outcome, status_time AS ended_at,
         row_number() OVER (PARTITION BY run_id ORDER BY status_time, status_id DESC) rn FROM e WHERE s IN ('SUCCESS', 'FAILED')) WHERE rn = 1)
SELECT en.run_id, en.report_code, en.outcome, st.started_at, en.ended_at,
       (epoch_us(en.ended_at) - epoch_us(st.started_at)) / 1000000.0 AS duration_seconds
FROM en JOIN st ON en.run_id = st.run_id
"""


def stuck_runs(events: DataFrame, hours: float = 6.0) -> DataFrame:
    """Runs with a RUNNING event, no end, and running since more than ``hours`` before the latest event."""
    # The latest event time is a single value, read once and used as a literal.
    latest_event = events.agg(F.max("status_time")).first()[0]
    s = run_summary(events).where(F.col("running").isNotNull() & F.col("end").isNull())
    ref = None if latest_event is None else latest_event.isoformat(sep=" ")
    s = s.withColumn("_ref", F.lit(ref).cast("timestamp_ntz"))
    since = F.col("running.t")
    over = micros_between(since, F.col("_ref")) > F.lit(int(hours * 3600 * 1_000_000))
    return s.where(over).select(
        "run_id", F.col("run_code").alias("report_code"), upper_trim(F.col("running.env")).alias("db_environment"),
        since.alias("running_since"), (seconds_between(since, F.col("_ref")) / 3600.0).alias("hours_stuck"),
    )


def report_stuck_runs(spark: SparkSession, root: str) -> DataFrame:
    return stuck_runs(read(spark, root, "report_status"))


REPORT_STUCK_RUNS_SQL = """
WITH e AS (SELECT * EXCLUDE (report_code), max(report_code) OVER (PARTITION BY run_id) AS report_code
           FROM (SELECT DISTINCT *, upper(trim(status)) AS s FROM report_status)),
ref AS (SELECT max(status_time) AS t FROM report_status),
run AS (SELECT * FROM (SELECT run_id, report_code, upper(trim(db_environment)) AS db_environment, status_time AS running_since,
          row_number() OVER (PARTITION BY run_id ORDER BY status_time, status_id DESC) rn FROM e WHERE s = 'RUNNING') WHERE rn = 1)
SELECT run.run_id, run.report_code, run.db_environment, run.running_since,
       (epoch_us(ref.t) - epoch_us(run.running_since)) / 3600000000.0 AS hours_stuck
FROM run, ref
WHERE run.run_id NOT IN (SELECT run_id FROM e WHERE s IN ('SUCCESS', 'FAILED'))
  AND epoch_us(ref.t) - epoch_us(run.running_since) > 21600000000
"""


def late_events(events: DataFrame, seconds: int = 3600) -> DataFrame:
    """Events that arrived more than ``seconds`` after they happened."""
    delay = seconds_between("status_time", "received_at")
    return (
        events.dropDuplicates(["status_id"])
        .where(micros_between("status_time", "received_at") > F.lit(seconds * 1_000_000))
        .select("status_id", "run_id", "status", "status_time", "received_at", delay.alias("delay_seconds"))
    )


def report_late_events(spark: SparkSession, root: str) -> DataFrame:
    return late_events(read(spark, root, "report_status"))


REPORT_LATE_EVENTS_SQL = """
SELECT DISTINCT status_id, run_id, status, status_time, received_at,
       (epoch_us(received_at) - epoch_us(status_time)) / 1000000.0 AS delay_seconds
FROM report_status WHERE epoch_us(received_at) - epoch_us(status_time) > 3600000000
"""


def daily_success_rate(events: DataFrame) -> DataFrame:
    """Per environment and day of a run's first event: runs, outcomes and success share."""
    s = run_summary(events)
    outcome = F.col("end.s")
    return (
        s.groupBy(upper_trim(F.col("first.env")).alias("db_environment"), F.to_date(F.col("first.t")).alias("run_date"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(outcome == "SUCCESS").alias("succeeded"),
            F.count_if(outcome == "FAILED").alias("failed"),
            F.count_if(outcome.isNull()).alias("unfinished"),
        )
        .withColumn("success_rate", F.col("succeeded") / F.col("runs"))
    )


def report_daily_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return daily_success_rate(read(spark, root, "report_status"))


REPORT_DAILY_SUCCESS_RATE_SQL = """
WITH e AS (SELECT * EXCLUDE (report_code), max(report_code) OVER (PARTITION BY run_id) AS report_code
           FROM (SELECT DISTINCT *, upper(trim(status)) AS s FROM report_status)),
f AS (SELECT * FROM (SELECT run_id, upper(trim(db_environment)) AS env, CAST(status_time AS DATE) AS d,
        row_number() OVER (PARTITION BY run_id ORDER BY status_time, status_id DESC) rn FROM e) WHERE rn = 1),
en AS (SELECT * FROM (SELECT run_id, s, row_number() OVER (PARTITION BY run_id ORDER BY status_time, status_id DESC) rn
        FROM e WHERE s IN ('SUCCESS', 'FAILED')) WHERE rn = 1)
SELECT f.env AS db_environment, f.d AS run_date, count(*) AS runs,
       count(*) FILTER (WHERE en.s = 'SUCCESS') AS succeeded, count(*) FILTER (WHERE en.s = 'FAILED') AS failed,
       count(*) FILTER (WHERE en.s IS NULL) AS unfinished,
       (count(*) FILTER (WHERE en.s = 'SUCCESS')) / count(*) AS success_rate
FROM f LEFT JOIN en ON f.run_id = en.run_id GROUP BY 1, 2
"""


def row_count_drops(events: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Successful runs that loaded less than ``ratio`` of the previous successful run's rows."""
    s = run_summary(events).where(F.col("success").isNotNull()).select(
        "run_id", F.col("run_code").alias("report_code"), upper_trim(F.col("success.env")).alias("db_environment"),
        F.col("success.t").alias("_t"), F.col("success.rows").alias("rows_loaded"),
    )
    s = sequence_within_key(s, ["report_code", "db_environment"], ["_t", "run_id"], lag=["run_id", "rows_loaded"])
    s = s.withColumnRenamed("_lag_run_id", "previous_run_id").withColumnRenamed("_lag_rows_loaded", "previous_rows_loaded")
    return s.where(
        F.col("rows_loaded").isNotNull() & (F.col("previous_rows_loaded") > 0)
        & (F.col("rows_loaded") < F.lit(ratio) * F.col("previous_rows_loaded"))
    ).select("report_code", "db_environment", "run_id", "rows_loaded", "previous_run_id", "previous_rows_loaded",
             (F.col("rows_loaded") / F.col("previous_rows_loaded")).alias("ratio"))


def report_row_count_drops(spark: SparkSession, root: str) -> DataFrame:
    return row_count_drops(read(spark, root, "report_status"))


REPORT_ROW_COUNT_DROPS_SQL = """
WITH e AS (SELECT * EXCLUDE (report_code), max(report_code) OVER (PARTITION BY run_id) AS report_code
           FROM (SELECT DISTINCT *, upper(trim(status)) AS s FROM report_status)),
su AS (SELECT * FROM (SELECT run_id, report_code, upper(trim(db_environment)) AS env, status_time AS t, rows_loaded,
         row_number() OVER (PARTITION BY run_id ORDER BY status_time, status_id DESC) rn FROM e WHERE s = 'SUCCESS') WHERE rn = 1),
p AS (SELECT *, lag(run_id) OVER w AS previous_run_id, lag(rows_loaded) OVER w AS previous_rows_loaded
      FROM su WINDOW w AS (PARTITION BY report_code, env ORDER BY t, run_id))
SELECT report_code, env AS db_environment, run_id, rows_loaded, previous_run_id, previous_rows_loaded,
       rows_loaded / previous_rows_loaded AS ratio
FROM p WHERE rows_loaded IS NOT NULL AND previous_rows_loaded > 0 AND rows_loaded < 0.5 * previous_rows_loaded
"""


def duration_outliers(events: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Runs whose duration is far from the report's median, by median absolute deviation.

    Medians are exact, and found by position, so a report may have any share
    of the runs.
    """
    d = run_durations(events)
    med = median_within_key(d, "report_code", "duration_seconds", "run_id").withColumnRenamed("median", "median_seconds")
    dev = d.join(med, "report_code").withColumn("_abs", F.abs(F.col("duration_seconds") - F.col("median_seconds")))
    mad = median_within_key(dev, "report_code", "_abs", "run_id").withColumnRenamed("median", "_mad")
    scale = F.lit(1.4826) * F.col("_mad")
    return (
        dev.join(mad, "report_code")
        .where((F.col("_mad") > 0) & (F.col("_abs") > F.lit(threshold) * scale))
        .select("run_id", "report_code", "duration_seconds", "median_seconds",
                ((F.col("duration_seconds") - F.col("median_seconds")) / scale).alias("score"))
    )


def report_duration_outliers(spark: SparkSession, root: str) -> DataFrame:
    return duration_outliers(read(spark, root, "report_status"))


REPORT_DURATION_OUTLIERS_SQL = """
WITH e AS (SELECT * EXCLUDE (report_code), max(report_code) OVER (PARTITION BY run_id) AS report_code
           FROM (SELECT DISTINCT *, upper(trim(status)) AS s FROM report_status)),
st AS (SELECT run_id, min(status_time) AS started_at FROM e WHERE s = 'RUNNING' GROUP BY run_id),
en AS (SELECT * FROM (SELECT run_id, report_code, status_time AS ended_at,
         row_number() OVER (PARTITION BY run_id ORDER BY status_time, status_id DESC) rn FROM e WHERE s IN ('SUCCESS', 'FAILED')) WHERE rn = 1),
d AS (SELECT en.run_id, en.report_code, (epoch_us(en.ended_at) - epoch_us(st.started_at)) / 1000000.0 AS dur
      FROM en JOIN st ON en.run_id = st.run_id),
m AS (SELECT report_code, median(dur) AS med FROM d GROUP BY report_code),
a AS (SELECT d.*, m.med, abs(d.dur - m.med) AS ad FROM d JOIN m USING (report_code)),
mad AS (SELECT report_code, median(ad) AS mad FROM a GROUP BY report_code)
SELECT a.run_id, a.report_code, a.dur AS duration_seconds, a.med AS median_seconds, (a.dur - a.med) / (1.4826 * mad.mad) AS score
FROM a JOIN mad USING (report_code) WHERE mad.mad > 0 AND a.ad > 3.5 * 1.4826 * mad.mad
"""


def checks_before_reports(events: DataFrame, log: DataFrame) -> DataFrame:
    """For each successful report run, the failed checks of the last check run before it.

    Both must be of one environment, spelled in any way.  ``checked_at`` is
    NULL, like the counts, if no check run came before.
    """
    started = run_summary(events).where(F.col("running").isNotNull() & (F.col("end.s") == "SUCCESS")).select(
        "run_id", F.col("running.code").alias("report_code"), F.col("running.t").alias("started_at"), lower_trim(F.col("running.env")).alias("_env")
    )
    result = upper_trim("check_result")
    runs = log.distinct().groupBy(lower_trim("db_environment").alias("_env"), F.col("checking_time").alias("checked_at")).agg(
        F.count_if(result == "FAIL").alias("failed"), F.count_if(result == "ERROR").alias("errored")
    )
    return latest_earlier(started, runs, "_env", "run_id", "started_at", "checked_at").select(
        "run_id", "report_code", "started_at", "checked_at", "failed", "errored"
    )


def reports_on_failed_checks(spark: SparkSession, root: str) -> DataFrame:
    """Successful report runs with the number of checks that failed just before them."""
    return checks_before_reports(read(spark, root, "report_status"), read(spark, root, "check_status"))


REPORTS_ON_FAILED_CHECKS_SQL = """
WITH e AS (SELECT DISTINCT *, upper(trim(status)) AS s FROM report_status),
st AS (SELECT * FROM (SELECT run_id, report_code, status_time AS started_at, lower(trim(db_environment)) AS env,
         row_number() OVER (PARTITION BY run_id ORDER BY status_time, status_id DESC) AS rn FROM e WHERE s = 'RUNNING') WHERE rn = 1),
en AS (SELECT * FROM (SELECT run_id, s, row_number() OVER (PARTITION BY run_id ORDER BY status_time, status_id DESC) AS rn
         FROM e WHERE s IN ('SUCCESS', 'FAILED')) WHERE rn = 1),
c AS (SELECT lower(trim(db_environment)) AS env, checking_time AS checked_at,
             count(*) FILTER (WHERE upper(trim(check_result)) = 'FAIL') AS failed, count(*) FILTER (WHERE upper(trim(check_result)) = 'ERROR') AS errored
      FROM (SELECT DISTINCT * FROM check_status) GROUP BY 1, 2)
SELECT st.run_id, st.report_code, st.started_at, c.checked_at, c.failed, c.errored
FROM st JOIN en ON st.run_id = en.run_id AND en.s = 'SUCCESS'
ASOF LEFT JOIN c ON st.env = c.env AND st.started_at >= c.checked_at
"""
