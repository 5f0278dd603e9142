"""Editing and merging tables without UPDATE or MERGE.

Parquet tables cannot be updated in place; an edit is a join of the table
with its change set followed by a choice per row, and the result is
published as a new version (see :mod:`tablewarden.operators.tables`).
Change sets are reduced to one row per key *before* the join, so a key with
many changes costs one row on the join's build side, and the target side
(one row per key) cannot be skewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.dedup import distinct_rows, latest_per_key


class DuplicateChangeError(ValueError):
    pass


def assert_unique_keys(changes: DataFrame, keys: list[str]) -> None:
    """Fail when a key of ``changes`` is NULL or appears twice (runs one small job)."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    bad = changes.groupBy(*keys).count().where((F.col("count") > 1) | any_null).limit(5).collect()
    if bad:
        raise DuplicateChangeError(f"change set has duplicate or NULL keys: {[tuple(b) for b in bad]}")


def edit_rows(df: DataFrame, changes: DataFrame, keys: list[str], columns: list[str], check: bool = True) -> DataFrame:
    """Replace ``columns`` of rows whose keys match a change; NULL values are set too.

    Rows are never added or removed: changes for unknown keys are ignored.
    With ``check`` a change set with duplicate or NULL keys is an error.
    A match flag decides, because ``coalesce`` could not set NULL.
    """
    if check:
        assert_unique_keys(changes, keys)
    ch = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_matched", F.lit(True))
    joined = df.join(ch, keys, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.select(
        *[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def latest_changes(changes: DataFrame, key: str, order: list[str], op: str = "op") -> DataFrame:
    """Exact repeats removed, then per key the greatest change in ``order``; ``op`` upper-cased."""
    deduped = distinct_rows(changes).withColumn(op, F.upper(F.col(op)))
    return latest_per_key(deduped, [key], order)


def merge_changes(
    target: DataFrame,
    latest: DataFrame,
    key: str,
    set_columns: list[str],
    upsert_ops: list[str],
    delete_ops: list[str],
    on_update: dict[str, Column] | None = None,
    on_insert: dict[str, Column] | None = None,
    op: str = "op",
) -> DataFrame:
    """Apply one change per key to ``target``: upserts set ``set_columns``, deletes remove.

    ``latest`` holds at most one change per key.  An upsert of an existing
    key sets ``set_columns`` (NULL included) and the ``on_update`` columns,
    keeping the rest; an upsert of a new key inserts a row with
    ``set_columns``, the ``on_insert`` columns and NULL elsewhere.  A delete
    of an unknown key does nothing; changes with other ops are ignored.
    Expressions in ``on_update``/``on_insert`` refer to change columns by
    their own names prefixed with ``_c_``.
    """
    on_update = on_update or {}
    on_insert = on_insert or {}
    ch = latest.select(*[F.col(c).alias(f"_c_{c}") for c in latest.columns]).withColumn("_has_change", F.lit(True))
    t = target.withColumn("_in_target", F.lit(True))
    joined = t.join(ch, t[key] == ch[f"_c_{key}"], "full_outer")
    in_target = F.coalesce(F.col("_in_target"), F.lit(False))
    cop = F.col(f"_c_{op}")
    upsert = F.coalesce(F.col("_has_change"), F.lit(False)) & F.coalesce(cop.isin(*upsert_ops), F.lit(False))
    delete = F.coalesce(cop.isin(*delete_ops), F.lit(False))
    keep = (in_target & ~delete) | (~in_target & upsert)
    out = []
    for c in target.columns:
        if c == key:
            expr = F.coalesce(F.col(key), F.col(f"_c_{key}"))
        elif c in set_columns:
            expr = F.when(upsert, F.col(f"_c_{c}")).otherwise(F.col(c))
        elif c in on_update or c in on_insert:
            upd = on_update.get(c, F.col(c))
            ins = on_insert.get(c, F.lit(None))
            expr = F.when(upsert & in_target, upd).when(upsert, ins).otherwise(F.col(c))
        else:
            expr = F.col(c)
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return joined.where(keep).select(*out)
