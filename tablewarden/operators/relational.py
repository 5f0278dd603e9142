"""Projection, the null filter and the null-last sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewarden.functions.text import is_missing


def project_all(df: DataFrame) -> DataFrame:
    """Every column of the current schema, in order."""
    return df.select("*")


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns, keeping repeated rows and NULLs.

    Unknown names fail here rather than being ignored.
    """
    missing = [c for c in columns if c.lower() not in {x.lower() for x in df.columns}]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*columns)


def _field(df: DataFrame, column: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name.lower() == column.lower():
            return f
    raise ValueError(f"unknown column: {column}")


def filter_is_null(df: DataFrame, column: str, empty_is_null: bool = True) -> DataFrame:
    """Rows whose value of ``column`` is missing.

    Missing is NULL, and also ``''`` for a text column when ``empty_is_null``
    (the rule of the source database).  The predicate is pushed into the scan.
    """
    f = _field(df, column)
    text = empty_is_null and isinstance(f.dataType, (T.StringType, T.VarcharType, T.CharType))
    return df.where(is_missing(F.col(f.name), text=text))


def sort_ascending(df: DataFrame, column: str) -> DataFrame:
    """The whole table sorted ascending on ``column``, NULLs last.

    Text compares by code point (binary), so case and leading spaces matter.
    Spark samples the key range and sorts each range partition, so the sort
    scales out; ties come in no set order.
    """
    f = _field(df, column)
    return df.orderBy(F.col(f.name).asc_nulls_last())
