"""Streams fed in two waves of files, restarted in between, must equal the batch jobs."""

from collections import Counter

from pyspark.sql import functions as F

from tablewarden.operators.tables import TableStore
from tablewarden.plans import contracts, receipts, reports
from tablewarden.plans.common import read
from tablewarden.sources.links import Link, stream_linked
from tablewarden.streaming import jobs
from tests.conftest import DATA

ROOT = f"{DATA}/odd"


def _waves(spark, scratch, table, parts, order):
    """Write ``table`` as ``parts`` files in shuffled order; return the folder link and file writer."""
    df = read(spark, ROOT, table).withColumn("_part", F.abs(F.hash(*order)) % parts)
    folder = f"{scratch}/landing/{table}.parquet"

    def write(wave):
        for p in wave:
            df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)

    return Link("landing", f"{scratch}/landing"), write


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_contract_merge_stream_with_restart_equals_batch_merge(spark, scratch):
    link, write = _waves(spark, scratch, "contract_changes", 4, ["change_seq"])
    store = TableStore(spark, f"{scratch}/store")
    job = jobs.StreamJob(spark, store, "merge")
    base = read(spark, ROOT, "manage_contract")
    write([3, 1])
    jobs.run_contract_changes_merge(job, base, stream_linked(spark, "contract_changes", link, max_files_per_trigger=1))
    write([0, 2])
    got = jobs.run_contract_changes_merge(job, base, stream_linked(spark, "contract_changes", link, max_files_per_trigger=1))
    expected = contracts.merge_contract_changes(base, read(spark, ROOT, "contract_changes"))
    assert _rows(got) == _rows(expected.select(*got.columns))


def test_aggregating_streams_with_restart_equal_batch_results(spark, scratch):
    link, write = _waves(spark, scratch, "report_status", 3, ["status_id"])
    store = TableStore(spark, f"{scratch}/store")
    latest, failures = jobs.StreamJob(spark, store, "latest"), jobs.StreamJob(spark, store, "failures")
    for wave in ([2], [0, 1]):
        write(wave)
        got = jobs.run_report_latest_status(latest, stream_linked(spark, "report_status", link, max_files_per_trigger=1))
        fails = jobs.run_report_failures(failures, stream_linked(spark, "report_status", link, max_files_per_trigger=1))
    assert _rows(got) == _rows(reports.latest_status(read(spark, ROOT, "report_status")).select(*got.columns))
    events = reports.distinct_events(read(spark, ROOT, "report_status"))
    failed_runs = events.where(F.col("_status") == "FAILED").select("run_id").distinct().count()
    assert fails.count() == failed_runs == fails.select("run_id").distinct().count()
    reported = store.read("report_failures")
    assert reported.count() == failed_runs == reported.select("run_id").distinct().count()


def test_sinks_write_each_source_row_once_across_restarts_and_replays(spark, scratch):
    link, write = _waves(spark, scratch, "receipt_base", 3, ["receipt_id", "loaded_at"])
    store = TableStore(spark, f"{scratch}/store")
    orphans = jobs.StreamJob(spark, store, "orphans")
    counts = jobs.StreamJob(spark, store, "counts")
    contracts_df = read(spark, ROOT, "manage_contract")
    for wave in ([0], [1, 2]):
        write(wave)
        got = jobs.run_receipt_orphans(orphans, stream_linked(spark, "receipt_base", link, max_files_per_trigger=1), contracts_df)
        hourly = jobs.run_receipt_null_counts(counts, stream_linked(spark, "receipt_base", link, max_files_per_trigger=1))
    # A batch replayed after a failure finds its id committed and adds nothing.
    jobs.append_once(store, "receipt_orphans", "orphans", 0, got.limit(1))
    assert _rows(store.read("receipt_orphans")) == _rows(receipts.orphans(read(spark, ROOT, "receipt_base"), contracts_df))
    total = read(spark, ROOT, "receipt_base").count()
    assert hourly.agg(F.sum("rows")).first()[0] == total
    assert hourly.select("window_start").distinct().count() == hourly.count()


def test_log_sink_conforms_and_quarantines(spark, scratch):
    link, write = _waves(spark, scratch, "check_status", 2, ["checking_time", "error_notes"])
    store = TableStore(spark, f"{scratch}/store")
    job = jobs.StreamJob(spark, store, "sink")
    for wave in ([1], [0]):
        write(wave)
        log = jobs.run_check_status_sink(job, stream_linked(spark, "check_status", link, max_files_per_trigger=1))
    source = read(spark, ROOT, "check_status").count()
    assert log.count() + store.read("check_status_rejected").count() == source
    assert log.where(F.col("error_notes") == "").count() == 0
    assert log.where(F.octet_length("error_notes") > 1000).count() == 0
