"""Each job with SQL stating its expected result, compared with DuckDB over the same tables."""

import pytest

from tablewarden.plans import checklog, checks, contracts, profiles, receipts, registry, reports, inspections
from tablewarden.streaming import jobs as streams
from tests.conftest import DATA
from tests.helpers import compare

TABLES = ["manage_contract", "receipt_base", "report_status", "check_rules", "rule_changes", "check_status", "contract_changes", "check_run_log"]

JOBS = [
    (inspections.contracts_without_leader, inspections.CONTRACTS_WITHOUT_LEADER_SQL),
    (inspections.receipt_profit_extract, inspections.RECEIPT_PROFIT_EXTRACT_SQL),
    (inspections.check_rules_by_table, inspections.CHECK_RULES_BY_TABLE_SQL),
    (inspections.report_status_snapshot, inspections.REPORT_STATUS_SNAPSHOT_SQL),
    (inspections.check_status_snapshot, inspections.CHECK_STATUS_SNAPSHOT_SQL),
    (inspections.linked_table_copy, inspections.LINKED_TABLE_COPY_SQL),
    (checks.null_check_run, checks.NULL_CHECK_RUN_SQL),
    (checklog.check_status_latest, checklog.CHECK_STATUS_LATEST_SQL),
    (checklog.check_fail_streaks, checklog.CHECK_FAIL_STREAKS_SQL),
    (checklog.check_flapping, checklog.CHECK_FLAPPING_SQL),
    (checklog.environment_result_diff, checklog.ENVIRONMENT_RESULT_DIFF_SQL),
    (checklog.error_condition_summary, checklog.ERROR_CONDITION_SUMMARY_SQL),
    (checklog.table_health_summary, checklog.TABLE_HEALTH_SUMMARY_SQL),
    (checklog.column_width_violations, checklog.COLUMN_WIDTH_VIOLATIONS_SQL),
    (checklog.check_run_duration, checklog.CHECK_RUN_DURATION_SQL),
    (profiles.column_null_profile, profiles.COLUMN_NULL_PROFILE_SQL),
    (profiles.profile_history_append, profiles.PROFILE_HISTORY_APPEND_SQL),
    (streams.stream_receipt_null_counts, streams.STREAM_RECEIPT_NULL_COUNTS_SQL),
    (streams.stream_report_failures, streams.STREAM_REPORT_FAILURES_SQL),
    (streams.stream_check_status_sink, streams.STREAM_CHECK_STATUS_SINK_SQL),
    (streams.stream_check_run, streams.STREAM_CHECK_RUN_SQL),
    (streams.stream_report_latest_status, reports.REPORT_LATEST_STATUS_SQL),
    (streams.stream_receipt_orphans, receipts.RECEIPT_ORPHANS_SQL),
    (streams.stream_contract_changes_merge, contracts.CONTRACT_CHANGES_MERGE_SQL),
    (checklog.check_status_dedup, checklog.CHECK_STATUS_DEDUP_SQL),
    (checklog.check_failure_trend, checklog.CHECK_FAILURE_TREND_SQL),
    (checklog.error_notes_parse, checklog.ERROR_NOTES_PARSE_SQL),
    (checklog.stale_rules, checklog.STALE_RULES_SQL),
    (checklog.check_status_archive, checklog.CHECK_STATUS_ARCHIVE_SQL),
    (checklog.conform_status_text, checklog.CONFORM_STATUS_TEXT_SQL),
    (checklog.conform_status_times, checklog.CONFORM_STATUS_TIMES_SQL),
    (checklog.check_status_append, checklog.CHECK_STATUS_APPEND_SQL),
    (registry.check_rules_edit_publish, registry.CHECK_RULES_EDIT_PUBLISH_SQL),
    (registry.check_rules_upsert, registry.CHECK_RULES_UPSERT_SQL),
    (registry.check_rules_history, registry.CHECK_RULES_HISTORY_SQL),
    (registry.rule_coverage, registry.RULE_COVERAGE_SQL),
    (registry.check_rules_dedup, registry.CHECK_RULES_DEDUP_SQL),
    (contracts.contract_changes_merge, contracts.CONTRACT_CHANGES_MERGE_SQL),
    (contracts.contract_versions, contracts.CONTRACT_VERSIONS_SQL),
    (contracts.contract_leader_edit, contracts.CONTRACT_LEADER_EDIT_SQL),
    (contracts.contract_number_duplicates, contracts.CONTRACT_NUMBER_DUPLICATES_SQL),
    (contracts.contract_date_violations, contracts.CONTRACT_DATE_VIOLATIONS_SQL),
    (contracts.contract_snapshot_diff, contracts.CONTRACT_SNAPSHOT_DIFF_SQL),
    (contracts.contract_duplicate_clusters, contracts.CONTRACT_DUPLICATE_CLUSTERS_SQL),
    (contracts.leader_name_conform, contracts.LEADER_NAME_CONFORM_SQL),
    (contracts.contract_leader_completeness, contracts.CONTRACT_LEADER_COMPLETENESS_SQL),
    (contracts.contracts_without_receipts, contracts.CONTRACTS_WITHOUT_RECEIPTS_SQL),
    (contracts.currency_domain_violations, contracts.CURRENCY_DOMAIN_VIOLATIONS_SQL),
    (receipts.receipt_dedup_publish, receipts.RECEIPT_DEDUP_PUBLISH_SQL),
    (receipts.receipts_by_department_month, receipts.RECEIPTS_BY_DEPARTMENT_MONTH_SQL),
    (receipts.receipts_after_contract_end, receipts.RECEIPTS_AFTER_CONTRACT_END_SQL),
    (receipts.receipt_payer_mismatch, receipts.RECEIPT_PAYER_MISMATCH_SQL),
    (receipts.receipt_orphans, receipts.RECEIPT_ORPHANS_SQL),
    (receipts.receipt_repeated_loads, receipts.RECEIPT_REPEATED_LOADS_SQL),
    (receipts.receipt_negative_profit, receipts.RECEIPT_NEGATIVE_PROFIT_SQL),
    (receipts.receipt_late_loads, receipts.RECEIPT_LATE_LOADS_SQL),
    (receipts.contract_overrun, receipts.CONTRACT_OVERRUN_SQL),
    (receipts.receipt_future_dates, receipts.RECEIPT_FUTURE_DATES_SQL),
    (receipts.receipt_daily_null_rate, receipts.RECEIPT_DAILY_NULL_RATE_SQL),
    (receipts.receipt_incremental_check, receipts.RECEIPT_INCREMENTAL_CHECK_SQL),
    (receipts.receipt_currency_mix, receipts.RECEIPT_CURRENCY_MIX_SQL),
    (reports.report_status_dedup, reports.REPORT_STATUS_DEDUP_SQL),
    (reports.report_latest_status, reports.REPORT_LATEST_STATUS_SQL),
    (reports.report_run_durations, reports.REPORT_RUN_DURATIONS_SQL),
    (reports.report_stuck_runs, reports.REPORT_STUCK_RUNS_SQL),
    (reports.report_late_events, reports.REPORT_LATE_EVENTS_SQL),
    (reports.report_daily_success_rate, reports.REPORT_DAILY_SUCCESS_RATE_SQL),
    (reports.report_row_count_drops, reports.REPORT_ROW_COUNT_DROPS_SQL),
    (reports.report_duration_outliers, reports.REPORT_DURATION_OUTLIERS_SQL),
    (reports.reports_on_failed_checks, reports.REPORTS_ON_FAILED_CHECKS_SQL),
    (receipts.receipt_value_drift, receipts.RECEIPT_VALUE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_expected_sql(spark, job, sql, folder):
    root = f"{DATA}/{folder}"
    only_job, only_sql = compare(job(spark, root), sql, root, TABLES)
    assert not only_job and not only_sql, (list(only_job)[:3], list(only_sql)[:3])


ZONE_SENSITIVE = [
    (reports.report_run_durations, reports.REPORT_RUN_DURATIONS_SQL),
    (reports.report_late_events, reports.REPORT_LATE_EVENTS_SQL),
    (reports.report_stuck_runs, reports.REPORT_STUCK_RUNS_SQL),
    (receipts.receipt_late_loads, receipts.RECEIPT_LATE_LOADS_SQL),
    (receipts.receipts_after_contract_end, receipts.RECEIPTS_AFTER_CONTRACT_END_SQL),
    (checklog.conform_status_times, checklog.CONFORM_STATUS_TIMES_SQL),
    (checklog.stale_rules, checklog.STALE_RULES_SQL),
]


@pytest.mark.parametrize("job,sql", ZONE_SENSITIVE, ids=[j.__name__ for j, _ in ZONE_SENSITIVE])
def test_times_do_not_depend_on_the_session_zone(spark, job, sql):
    # sf0.01 holds a run that crosses the 2024-03-10 daylight-saving change in New York.
    root = f"{DATA}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        only_job, only_sql = compare(job(spark, root), sql, root, TABLES)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert not only_job and not only_sql, (list(only_job)[:3], list(only_sql)[:3])
