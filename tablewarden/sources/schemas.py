"""Declared schemas of the checked tables, the registry and the log.

Text columns are ``StringType``; the widths the registry and the log declare
(``VARCHAR2(n)`` in the source database) are kept separately in ``WIDTHS`` and
enforced in bytes by :func:`tablewarden.operators.conform.conform_text`.
``DATE`` columns are zone-less timestamps (``TimestampNTZType``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()
_S = T.StringType()
_L = T.LongType()
_AMOUNT = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MANAGE_CONTRACT = _schema(
    ("contract_id", _L),
    ("contract_no", _S),
    ("contract_name", _S),
    ("customer_name", _S),
    ("department", _S),
    ("leader_name", _S),
    ("signed_date", _NTZ),
    ("start_date", _NTZ),
    ("end_date", _NTZ),
    ("contract_amount", _AMOUNT),
    ("currency", _S),
    ("status", _S),
    ("updated_at", _NTZ),
)

RECEIPT_BASE = _schema(
    ("receipt_id", _L),
    ("contract_id", _L),
    ("receipt_no", _S),
    ("receipt_date", _NTZ),
    ("amount", _AMOUNT),
    ("budget_profit", T.DoubleType()),
    ("currency", _S),
    ("payer_name", _S),
    ("remark", _S),
    ("loaded_at", _NTZ),
)

REPORT_STATUS = _schema(
    ("status_id", _L),
    ("report_code", _S),
    ("run_id", _L),
    ("status", _S),
    ("status_time", _NTZ),
    ("received_at", _NTZ),
    ("rows_loaded", _L),
    ("message", _S),
    ("db_environment", _S),
)

CHECK_RULES = _schema(
    ("rule_id", _L),
    ("table_name", _S),
    ("check_type", _S),
    ("column_name", _S),
    ("sql_code", _S),
    ("owner", _S),
    ("created_at", _NTZ),
)

RULE_CHANGES = _schema(
    ("change_id", _L),
    ("rule_id", _L),
    ("op", _S),
    ("table_name", _S),
    ("check_type", _S),
    ("column_name", _S),
    ("sql_code", _S),
    ("changed_at", _NTZ),
    ("changed_by", _S),
)

CHECK_STATUS = _schema(
    ("db_environment", _S),
    ("table_name", _S),
    ("check_type", _S),
    ("check_result", _S),
    ("error_notes", _S),
    ("checking_time", _NTZ),
)

CONTRACT_CHANGES = _schema(
    ("change_seq", _L),
    ("contract_id", _L),
    ("op", _S),
    ("leader_name", _S),
    ("contract_amount", _AMOUNT),
    ("status", _S),
    ("end_date", _NTZ),
    ("changed_at", _NTZ),
)

CHECK_RUN_LOG = _schema(
    ("attempt_id", _L),
    ("rule_id", _L),
    ("db_environment", _S),
    ("checking_time", _NTZ),
    ("started_at", _NTZ),
    ("ended_at", _NTZ),
)

DECLARED: dict[str, T.StructType] = {
    "manage_contract": MANAGE_CONTRACT,
    "receipt_base": RECEIPT_BASE,
    "report_status": REPORT_STATUS,
    "check_rules": CHECK_RULES,
    "rule_changes": RULE_CHANGES,
    "check_status": CHECK_STATUS,
    "contract_changes": CONTRACT_CHANGES,
    "check_run_log": CHECK_RUN_LOG,
}

# Declared text widths in UTF-8 bytes: the registry (table_name, check_type,
# column_name 200, sql_code 500) and the log (four columns of 200, notes 1000).
WIDTHS: dict[str, dict[str, int]] = {
    "check_rules": {"table_name": 200, "check_type": 200, "column_name": 200, "sql_code": 500},
    "check_status": {
        "db_environment": 200,
        "table_name": 200,
        "check_type": 200,
        "check_result": 200,
        "error_notes": 1000,
    },
}

# The four tables the checks run against.
CHECKED_TABLES = ("manage_contract", "receipt_base", "report_status", "check_status")
