"""Conforming rows to declared widths and to the ``DATE`` meaning of times."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.text import empty_to_null
from tablewarden.functions.times import floor_to_second


def _length(c: Column, unit: str) -> Column:
    if unit == "byte":
        return F.octet_length(c)
    if unit == "char":
        return F.char_length(c)
    raise ValueError(f"unit must be 'byte' or 'char', not {unit!r}")


def width_flags(df: DataFrame, widths: dict[str, int], unit: str = "byte") -> tuple[Column, Column]:
    """``(fits, offending)`` for every row.

    ``fits`` is true when no value is wider than its column's width (NULL
    always fits); ``offending`` lists the over-wide columns in schema order.
    """
    cols = [c for c in df.columns if c in widths]
    over = {c: F.coalesce(_length(F.col(c), unit) > F.lit(widths[c]), F.lit(False)) for c in cols}
    fits = reduce(lambda a, b: a & b, [~o for o in over.values()], F.lit(True))
    offending = F.filter(F.array(*[F.when(over[c], F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return fits, offending


def conform_text(df: DataFrame, widths: dict[str, int], unit: str = "byte") -> tuple[DataFrame, DataFrame]:
    """Split rows into those that fit the declared widths and those that don't.

    Accepted rows have ``''`` turned into NULL in the width-bounded columns;
    nothing is trimmed or cut.  Rejected rows keep their values and gain an
    ``offending_columns`` array.  Accepted plus rejected equals the input.
    """
    fits, offending = width_flags(df, widths, unit)
    flagged = df.withColumn("_fits", fits)
    accepted = flagged.where(F.col("_fits")).select(
        *[empty_to_null(F.col(c)).alias(c) if c in widths else F.col(c) for c in df.columns]
    )
    rejected = flagged.where(~F.col("_fits")).select(*df.columns, offending.alias("offending_columns"))
    return accepted, rejected


def mark_fitting(df: DataFrame, widths: dict[str, int], unit: str = "byte") -> DataFrame:
    """Every row plus ``accepted``; accepted rows have ``''`` as NULL."""
    fits, _ = width_flags(df, widths, unit)
    return df.withColumn("accepted", fits).select(
        *[F.when(F.col("accepted"), empty_to_null(F.col(c))).otherwise(F.col(c)).alias(c) if c in widths else F.col(c)
          for c in df.columns],
        "accepted",
    )


def conform_runs(
    df: DataFrame, widths: dict[str, int], run_keys: list[str], time_columns: list[str], unit: str = "byte"
) -> tuple[DataFrame, DataFrame]:
    """Conform whole runs: a run with any over-wide value is rejected whole.

    A run is the set of rows sharing ``run_keys``.  Accepted runs are
    conformed (``''`` as NULL, times floored to the second); rejected runs are
    returned unchanged with the run's offending columns.
    """
    fits, offending = width_flags(df, widths, unit)
    flagged = df.withColumn("_fits", fits).withColumn("_off", offending)
    # The keys of runs with an over-wide value: deduplicated before the join, so a run of any
    # size is one row there; NULL keys match NULL keys.
    bad = flagged.where(~F.col("_fits")).select(*[F.col(k).alias(f"_bad_{k}") for k in run_keys]).distinct()
    same_run = reduce(lambda a, b: a & b, [flagged[k].eqNullSafe(bad[f"_bad_{k}"]) for k in run_keys])
    accepted = conform_datetime(
        flagged.join(bad, same_run, "left_anti").select(
            *[empty_to_null(F.col(c)).alias(c) if c in widths else F.col(c) for c in df.columns]
        ),
        time_columns,
    )
    rejected = flagged.join(bad, same_run, "left_semi").select(*df.columns, F.col("_off").alias("offending_columns"))
    return accepted, rejected


def conform_datetime(df: DataFrame, columns: list[str]) -> DataFrame:
    """Zone-less timestamps floored to the whole second, NULL kept."""
    return df.select(*[floor_to_second(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])
