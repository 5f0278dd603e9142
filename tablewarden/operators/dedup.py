"""Exact deduplication and latest-row-per-key selection.

Both are aggregations with a map-side partial step, so a key holding a
third of all rows is reduced inside each input partition before the shuffle
instead of landing whole in one task (as a window over that key would).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, NULL equal to NULL."""
    return df.distinct()


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Per key, the row that is greatest in ``order`` (then in the other columns).

    ``order`` columns are compared in sequence, NULL least.  Ties on ``order``
    are broken by the remaining columns, so the choice is deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c).alias(c) for c in rest]
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)
