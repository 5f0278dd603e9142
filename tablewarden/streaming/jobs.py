"""Streaming jobs: receipts, report events, check results and contract changes as they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewarden.functions.notes import rule_id_of
from tablewarden.functions.text import is_missing, upper_trim
from tablewarden.operators.conform import mark_fitting, width_flags
from tablewarden.operators.dedup import latest_per_key
from tablewarden.operators.tables import TableStore
from tablewarden.plans.common import new_store, read
from tablewarden.plans.contracts import merge_contract_changes
from tablewarden.plans.registry import receipt_null_rules
from tablewarden.sources.links import stream_linked, warehouse_link
from tablewarden.sources.schemas import CHECK_STATUS, WIDTHS


# -- exactly-once sinks -----------------------------------------------------------------------------
def append_once(store: TableStore, name: str, stream: str, batch_id: int, df: DataFrame) -> None:
    """Append a micro-batch to ``name`` unless that batch is already there."""
    if not store.exists(name):
        store.create_table(name, df.schema)
    store.append(name, df, segment=batch_segment(stream, batch_id))


def batch_segment(stream: str, batch_id: int) -> str:
    """The segment that holds a batch of a stream."""
    return f"{stream}-{batch_id}"


def run_available(stream: DataFrame, handle, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed
    batch.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class StreamJob:
    """A store and a checkpoint folder shared by the runs (and restarts) of one stream."""

    def __init__(self, spark: SparkSession, store: TableStore, name: str):
        self.spark = spark
        self.store = store
        self.name = name
        self.checkpoint = f"{store.root}/_streams/{name}"


# -- hourly missing receipt fields ----------------------------------------------------------------
def receipt_null_counts_stream(receipts: DataFrame) -> DataFrame:
    """Running counts per one-hour tumbling window of loaded_at (no row is ever too late)."""
    return receipts.groupBy(F.window("loaded_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("contract_id").isNull()).alias("null_contract"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("budget_profit").isNull()).alias("null_profit"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "rows", "null_contract", "null_amount", "null_profit")


STREAM_RECEIPT_NULL_COUNTS_SQL = """
SELECT date_trunc('hour', loaded_at) AS window_start, date_trunc('hour', loaded_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS "rows", count(*) FILTER (WHERE contract_id IS NULL) AS null_contract,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount, count(*) FILTER (WHERE budget_profit IS NULL) AS null_profit
FROM receipt_base GROUP BY 1, 2
"""


def run_receipt_null_counts(job: StreamJob, receipts: DataFrame) -> DataFrame:
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(job.store, "hourly_null_counts", job.name, batch_id, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    run_available(receipt_null_counts_stream(receipts), handle, job.checkpoint, "update")
    return latest_by_batch(job.store.read("hourly_null_counts"), ["window_start"])


def latest_by_batch(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest update of each key (updates carry running totals, newest batch last)."""
    return latest_per_key(updates, keys, ["batch_id"]).drop("batch_id")


def stream_receipt_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing receipt fields per hour of load time, counted as receipts stream in."""
    job = StreamJob(spark, new_store(spark, "stream-null-counts"), "receipt_null_counts")
    return run_receipt_null_counts(job, stream_linked(spark, "receipt_base", warehouse_link(root)))


# -- latest status per report run ------------------------------------------------------------------
def latest_status_stream(events: DataFrame) -> DataFrame:
    """Per run, the latest event so far and the number of distinct events.

    Repeated deliveries are dropped first, by one small state entry for each
    event id, so that a run's own entry stays small however many events it has.
    """
    latest = F.max(F.struct("status_time", "status_id", upper_trim("status").alias("s"), "db_environment"))
    return events.dropDuplicates(["status_id"]).groupBy("run_id").agg(
        latest.alias("_l"), F.max("report_code").alias("report_code"), F.count(F.lit(1)).alias("events")
    ).select(
        "run_id", "report_code", F.col("_l.s").alias("status"),
        F.col("_l.status_time").alias("status_time"), F.col("_l.db_environment").alias("db_environment"),
        "events",
    )


def run_report_latest_status(job: StreamJob, events: DataFrame) -> DataFrame:
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(job.store, "report_latest_status", job.name, batch_id, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    run_available(latest_status_stream(events), handle, job.checkpoint, "update")
    return latest_by_batch(job.store.read("report_latest_status"), ["run_id"])


def stream_report_latest_status(spark: SparkSession, root: str) -> DataFrame:
    job = StreamJob(spark, new_store(spark, "stream-latest-status"), "report_latest_status")
    return run_report_latest_status(job, stream_linked(spark, "report_status", warehouse_link(root)))


# -- failed report runs ------------------------------------------------------------------------------
def failures_stream(events: DataFrame) -> DataFrame:
    """Per run with a FAILED event: its earliest failure so far (ties: greatest status_id)."""
    failed = upper_trim("status") == "FAILED"
    first = F.min(F.when(failed, F.struct("status_time", (-F.col("status_id")).alias("k"), "db_environment", "message")))
    runs = events.groupBy("run_id").agg(first.alias("_f"), F.max("report_code").alias("report_code"))
    return runs.where(F.col("_f").isNotNull()).select(
        "run_id", "report_code", F.col("_f.db_environment").alias("db_environment"),
        F.col("_f.status_time").alias("failed_at"), F.col("_f.message").alias("message"),
    )


STREAM_REPORT_FAILURES_SQL = """
WITH e AS (SELECT DISTINCT *, max(report_code) OVER (PARTITION BY run_id) AS run_code FROM report_status),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY status_time, status_id DESC) AS rn
      FROM e WHERE upper(trim(status)) = 'FAILED')
SELECT run_id, run_code AS report_code, db_environment, status_time AS failed_at, message FROM r WHERE rn = 1
"""


def run_report_failures(job: StreamJob, events: DataFrame) -> DataFrame:
    """Report each failed run once, and return its earliest failure.

    ``report_failures`` gets a run when its first failure arrives, and never again.  A
    failure that happened earlier but arrives later is only a correction: those are kept
    in ``report_failure_updates``, from which the returned rows come.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(job.store, "report_failure_updates", job.name, batch_id, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        if job.store.exists("report_failures"):
            known = job.store.read("report_failures").select(F.col("run_id").alias("_known"))
            batch = batch.join(known, F.col("run_id").eqNullSafe(F.col("_known")), "left_anti")
        append_once(job.store, "report_failures", job.name, batch_id, batch)

    run_available(failures_stream(events), handle, job.checkpoint, "update")
    return latest_by_batch(job.store.read("report_failure_updates"), ["run_id"])


def stream_report_failures(spark: SparkSession, root: str) -> DataFrame:
    job = StreamJob(spark, new_store(spark, "stream-failures"), "report_failures")
    return run_report_failures(job, stream_linked(spark, "report_status", warehouse_link(root)))


# -- check results into the log ------------------------------------------------------------------------
def run_check_status_sink(job: StreamJob, results: DataFrame) -> DataFrame:
    """Conform arriving results; accepted rows go to the log, rejected ones to a quarantine."""
    widths = WIDTHS["check_status"]
    if not job.store.exists("check_status"):
        job.store.create_table("check_status", CHECK_STATUS, widths)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, offending = width_flags(batch, widths)
        marked = mark_fitting(batch, widths).withColumn("offending_columns", offending)
        marked = marked.persist()
        try:
            append_once(job.store, "check_status_rejected", job.name, batch_id,
                        marked.where(~F.col("accepted")).drop("accepted"))
            append_once(job.store, "check_status", job.name, batch_id,
                        marked.where(F.col("accepted")).select(*[f.name for f in CHECK_STATUS.fields]))
        finally:
            marked.unpersist()

    run_available(results, handle, job.checkpoint)
    return job.store.read("check_status")


STREAM_CHECK_STATUS_SINK_SQL = """
WITH f AS (SELECT *, coalesce(strlen(db_environment) <= 200, true) AND coalesce(strlen(table_name) <= 200, true)
                  AND coalesce(strlen(check_type) <= 200, true) AND coalesce(strlen(check_result) <= 200, true)
                  AND coalesce(strlen(error_notes) <= 1000, true) AS accepted FROM check_status)
SELECT nullif(db_environment, '') AS db_environment, nullif(table_name, '') AS table_name,
       nullif(check_type, '') AS check_type, nullif(check_result, '') AS check_result,
       nullif(error_notes, '') AS error_notes, checking_time
FROM f WHERE accepted
"""


def stream_check_status_sink(spark: SparkSession, root: str) -> DataFrame:
    job = StreamJob(spark, new_store(spark, "stream-log-sink"), "check_status_sink")
    return run_check_status_sink(job, stream_linked(spark, "check_status", warehouse_link(root)))


# -- orphan receipts -------------------------------------------------------------------------------------
def run_receipt_orphans(job: StreamJob, receipts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Receipts whose contract is unknown, written to a quarantine table as they arrive."""
    flagged = (
        receipts.where(F.col("contract_id").isNotNull())
        .select("receipt_id", "contract_id", "receipt_no", "amount", "loaded_at")
        .join(contracts.select("contract_id"), "contract_id", "left_anti")
        .select("receipt_id", "contract_id", "receipt_no", "amount", "loaded_at")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(job.store, "receipt_orphans", job.name, batch_id, batch)

    run_available(flagged, handle, job.checkpoint)
    if not job.store.exists("receipt_orphans"):
        return job.spark.createDataFrame([], flagged.schema)
    return job.store.read("receipt_orphans")


def stream_receipt_orphans(spark: SparkSession, root: str) -> DataFrame:
    job = StreamJob(spark, new_store(spark, "stream-orphans"), "receipt_orphans")
    link = warehouse_link(root)
    return run_receipt_orphans(job, stream_linked(spark, "receipt_base", link), read(spark, root, "manage_contract"))


# -- contract changes ------------------------------------------------------------------------------------
def run_contract_changes_merge(job: StreamJob, contracts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply arriving contract changes; returns the contracts as they now stand.

    A micro-batch appends the latest change of each of its contracts, so it
    costs what it holds, not what the contract table does, and becomes
    visible whole.  Readers merge these changes with the contracts that the stream
    started from.  A contract's latest change wins there, in whatever order
    the batches arrived.
    """
    if not job.store.exists("manage_contract"):
        job.store.publish("manage_contract", contracts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(job.store, "applied_changes", job.name, batch_id, latest_per_key(batch, ["contract_id"], ["changed_at", "change_seq"]))

    run_available(changes, handle, job.checkpoint)
    started = job.store.read("manage_contract")
    return merge_contract_changes(started, job.store.read("applied_changes")) if job.store.exists("applied_changes") else started


def stream_contract_changes_merge(spark: SparkSession, root: str) -> DataFrame:
    job = StreamJob(spark, new_store(spark, "stream-contract-merge"), "contract_changes_merge")
    changes = stream_linked(spark, "contract_changes", warehouse_link(root))
    return run_contract_changes_merge(job, read(spark, root, "manage_contract"), changes)


# -- NOT_NULL checks over arriving receipts ----------------------------------------------------------------
def run_stream_check(job: StreamJob, rules: DataFrame, receipts: DataFrame, environment: str = "stream") -> DataFrame:
    """Run the receipt NOT_NULL rules on every micro-batch; one log row per rule and batch."""
    wanted = receipt_null_rules(rules, receipts.schema)
    types = {f.name: f.dataType for f in receipts.schema.fields}
    columns = sorted({c for *_, c in wanted})
    if not job.store.exists("check_status"):
        job.store.create_table("check_status", CHECK_STATUS, WIDTHS["check_status"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not wanted or job.store.has_segment("check_status", batch_segment(job.name, batch_id)):
            return
        counts = batch.agg(*[F.count_if(is_missing(c, text=isinstance(types[c], T.StringType))).alias(c) for c in columns]).first()
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        rows = [
            (environment, table, ctype, "PASS" if counts[c] == 0 else "FAIL", f"rule {rid}: {counts[c]} rows", at)
            for rid, table, ctype, c in wanted
        ]
        job.store.append("check_status", job.spark.createDataFrame(rows, CHECK_STATUS), segment=batch_segment(job.name, batch_id))

    run_available(receipts, handle, job.checkpoint)
    log = job.store.read("check_status")
    n = F.regexp_extract("error_notes", r"^rule [0-9]+: ([0-9]+) rows$", 1).cast("bigint")
    totals = log.select(rule_id_of("error_notes").alias("rule_id"), n.alias("n")).groupBy("rule_id").agg(F.sum("n").alias("missing"))
    ids = job.spark.createDataFrame([(rid,) for rid, *_ in wanted], "rule_id bigint")
    return ids.join(totals, "rule_id", "left").select("rule_id", F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"))


def _receipt_missing_sql() -> str:
    from tablewarden.sources.schemas import RECEIPT_BASE

    parts = []
    for f in RECEIPT_BASE.fields:
        c = f'"{f.name}"'
        cond = f"{c} IS NULL OR {c} = ''" if isinstance(f.dataType, T.StringType) else f"{c} IS NULL"
        parts.append(f"SELECT '{f.name.lower()}' AS c, count(*) FILTER (WHERE {cond}) AS n FROM receipt_base")
    return "\nUNION ALL\n".join(parts)


# DuckDB: per runnable NOT_NULL rule on receipt_base, its missing values over the whole table.
STREAM_CHECK_RUN_SQL = f"""
WITH cols AS (
{_receipt_missing_sql()}
)
SELECT r.rule_id, c.n AS missing
FROM check_rules r JOIN cols c ON lower(r.column_name) = c.c
WHERE r.check_type = 'NOT_NULL' AND lower(r.table_name) = 'receipt_base'
"""


def stream_check_run(spark: SparkSession, root: str) -> DataFrame:
    job = StreamJob(spark, new_store(spark, "stream-check-run"), "check_run")
    receipts = stream_linked(spark, "receipt_base", warehouse_link(root))
    return run_stream_check(job, read(spark, root, "check_rules"), receipts)
