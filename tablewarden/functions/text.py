"""Text predicates and normalizations.

The checked tables follow the rule of their origin database: an empty string
is a missing value, while a string of spaces is present.  These helpers make
that rule explicit and keep it pushable into the Parquet scan.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, text: bool = True) -> Column:
    """NULL, or ``''`` for text columns.

    Written as ``c IS NULL OR c = ''`` rather than ``nullif(c, '') IS NULL``
    so that Spark pushes it into Parquet and JDBC scans.  Never compare a
    non-text column with ``''``: under ANSI SQL that is a cast error.
    """
    c = col(c)
    return (c.isNull() | (c == F.lit(""))) if text else c.isNull()


def is_blank(c: str | Column) -> Column:
    """Text of one or more characters that are all white space, ideographic spaces included."""
    return F.coalesce(col(c).rlike(r"(?U)^\s+$"), F.lit(False))


def empty_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def byte_length(c: str | Column) -> Column:
    """Length in UTF-8 bytes, the unit of the declared widths."""
    return F.octet_length(col(c))


def upper_trim(c: str | Column) -> Column:
    """Spaces at both ends removed, letters upper-cased (status, result codes)."""
    return F.upper(F.trim(col(c)))


def lower_trim(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


def strip_white(c: str | Column) -> Column:
    """White space (Unicode, ideographic space included) removed at both ends."""
    return F.regexp_replace(col(c), r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$", "")


def _nfc_trim_udf():
    """The pandas UDF behind :func:`nfc_trim`.

    The conversion is a nested function, so Spark ships it to the Python
    workers by value and they need no copy of this package.
    """

    def conform(s: pd.Series) -> pd.Series:
        # Normalizing can bring white space to an end, so it is stripped again.
        found = s.astype(object).str.strip().str.normalize("NFC").str.strip()
        return found.where(found.notna() & (found != ""), None)

    return pandas_udf(conform, T.StringType())


def nfc_trim(c: str | Column) -> Column:
    """Unicode white space stripped, NFC form, blank as NULL.

    Spark has no Unicode normalization function, so this one step runs as an
    Arrow-batched pandas UDF.
    """
    return _nfc_trim_udf()(col(c))
