"""Inspections of the linked warehouse and full reads of the checker's tables.

* contracts without a leader in the linked warehouse (null filter, pushed
  into the scan);
* the budget profit column of every linked receipt (column pruning);
* the registry sorted by table name, NULL names last (range-partitioned sort);
* full reads of the report status table and the check log;
* a copy of a linked table into a local published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators.relational import filter_is_null, project_all, project_columns, sort_ascending
from tablewarden.plans.common import new_store, read
from tablewarden.sources.links import Link, scan_linked, warehouse_link


def contracts_without_leader(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse contracts whose leader_name is NULL or ''; ' ' is a leader."""
    contracts = scan_linked(spark, "manage_contract", warehouse_link(root))
    return project_all(filter_is_null(contracts, "leader_name", empty_is_null=True))


def receipt_profit_extract(spark: SparkSession, root: str) -> DataFrame:
    """budget_profit of every linked receipt row, NULL and NaN as stored."""
    receipts = scan_linked(spark, "receipt_base", warehouse_link(root))
    return project_columns(receipts, ["budget_profit"])


def check_rules_by_table(spark: SparkSession, root: str) -> DataFrame:
    """The registry sorted by table_name ascending (code point order), NULL last."""
    return sort_ascending(read(spark, root, "check_rules"), "table_name")


def report_status_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every report status row as stored."""
    return project_all(read(spark, root, "report_status"))


def check_status_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every check log row as stored."""
    return project_all(read(spark, root, "check_status"))


def copy_linked_table(spark: SparkSession, table: str, link: Link, store, name: str | None = None) -> DataFrame:
    """Copy ``table`` of ``link`` into ``store`` as a published table.

    The copy is published only after its row count matches the source's.
    """
    source = scan_linked(spark, table, link)
    return store.publish(name or table, source, verify_rows=True)


def linked_table_copy(spark: SparkSession, root: str) -> DataFrame:
    """A local published copy of the warehouse's receipt table, read back."""
    store = new_store(spark, "linked-copy")
    return copy_linked_table(spark, "receipt_base", warehouse_link(root), store)


CONTRACTS_WITHOUT_LEADER_SQL = "SELECT * FROM manage_contract WHERE leader_name IS NULL OR leader_name = ''"
RECEIPT_PROFIT_EXTRACT_SQL = "SELECT budget_profit FROM receipt_base"
CHECK_RULES_BY_TABLE_SQL = "SELECT * FROM check_rules ORDER BY table_name ASC NULLS LAST"
REPORT_STATUS_SNAPSHOT_SQL = "SELECT * FROM report_status"
CHECK_STATUS_SNAPSHOT_SQL = "SELECT * FROM check_status"
LINKED_TABLE_COPY_SQL = "SELECT * FROM receipt_base"
