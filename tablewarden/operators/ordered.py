"""Positions, neighbours and running sums within a key, without one task per key.

A window partitioned by a key sends all rows of that key to one task; a key
holding a third of the table would make that task a third of the job.  Here
rows are range-partitioned on ``(key, order)``, so a hot key is cut into
contiguous *chunks* spread over several partitions.  Each chunk is handled
on its own (a window over ``(partition, key)``, bounded by the partition's
size), and a small per-chunk summary (row count, running totals, first and
last row) stitches the chunks of a key together: offsets come from the
chunks before, and the neighbours across a boundary from the adjacent chunk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.session import ensure_checkpoint_dir


def sequence_within_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    lag: list[str] = (),
    lead: list[str] = (),
    running: list[str] = (),
    first: list[str] = (),
) -> DataFrame:
    """``df`` plus ``_pos`` (1-based position in ``order`` within ``keys``), ``_rows`` (rows of
    the key), ``_lag_<c>`` / ``_lead_<c>`` (the previous / next row's ``c``), ``_run_<c>``
    (running sum of ``c`` up to and including the row) and ``_first_<c>`` (``c`` of the key's
    first row).

    ``order`` must order the rows of a key totally.  NULL keys form a group.
    """
    lag, lead, running, first = list(lag), list(lead), list(running), list(first)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*keys, *order).withColumn("_chunk", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_chunk", *keys).orderBy(*order)
    local = ranged.withColumn("_lpos", F.row_number().over(w)).withColumn(
        "_ln", F.count(F.lit(1)).over(Window.partitionBy("_chunk", *keys))
    )
    for c in lag:
        local = local.withColumn(f"_llag_{c}", F.lag(c).over(w))
    for c in lead:
        local = local.withColumn(f"_llead_{c}", F.lead(c).over(w))
    for c in running:
        local = local.withColumn(f"_lrun_{c}", F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)))

    rank = F.struct(*[F.col(o) for o in order])
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(c).alias(f"_tot_{c}") for c in running]
    if lead:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in lead]), rank).alias("_first"))
    if lag:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in lag]), rank).alias("_last"))
    if first:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in first]), rank).alias("_head"))
    chunks = ranged.groupBy("_chunk", *keys).agg(*aggs)
    cw = Window.partitionBy(*keys).orderBy("_chunk")
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).withColumn(
        "_rows", F.sum("_n").over(Window.partitionBy(*keys))
    )
    for c in running:
        chunks = chunks.withColumn(f"_roff_{c}", F.sum(f"_tot_{c}").over(before))
    if lead:
        chunks = chunks.withColumn("_next_first", F.lead("_first").over(cw))
    if lag:
        chunks = chunks.withColumn("_prev_last", F.lag("_last").over(cw))
    if first:
        chunks = chunks.withColumn("_head", F.first("_head").over(cw))
    chunks = chunks.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_chunk").alias("_k_chunk"),
                           *[c for c in chunks.columns if c.startswith(("_off", "_rows", "_roff_", "_next_first", "_prev_last", "_head"))])

    cond = reduce(lambda a, b: a & b, [local[k].eqNullSafe(chunks[f"_k_{k}"]) for k in keys], local["_chunk"] == chunks["_k_chunk"])
    j = local.join(chunks, cond)
    out = [F.col(c) for c in df.columns]
    out.append((F.col("_off") + F.col("_lpos")).alias("_pos"))
    out.append(F.col("_rows"))
    for c in lag:
        out.append(F.when(F.col("_lpos") == 1, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_llag_{c}")).alias(f"_lag_{c}"))
    for c in lead:
        out.append(F.when(F.col("_lpos") == F.col("_ln"), F.col(f"_next_first.{c}")).otherwise(F.col(f"_llead_{c}")).alias(f"_lead_{c}"))
    for c in running:
        out.append((F.coalesce(F.col(f"_roff_{c}"), F.lit(0)) + F.col(f"_lrun_{c}")).alias(f"_run_{c}"))
    for c in first:
        out.append(F.col(f"_head.{c}").alias(f"_first_{c}"))
    return j.select(*out)


def median_within_key(df: DataFrame, key: str, value: str, row_id: str) -> DataFrame:
    """``key, median`` of ``value``: the middle one, or the mean of the middle two of an even count.

    The middle rows are found by their position, so no task holds all values of
    a key.  ``row_id`` identifies a row; rows without a value don't count.
    """
    placed = sequence_within_key(df.where(F.col(value).isNotNull()).select(key, value, row_id), [key], [value, row_id])
    middle = (2 * F.col("_pos") >= F.col("_rows")) & (2 * F.col("_pos") <= F.col("_rows") + 2)
    return placed.where(middle).groupBy(key).agg(F.avg(value).alias("median"))
