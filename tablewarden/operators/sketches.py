"""Most frequent keys and column samples of very large tables.

Spark's own sketches cover distinct counts (``approx_count_distinct``, a
HyperLogLog++) and quantiles (``percentile_approx``, a Greenwald-Khanna
summary).  Frequent keys are counted exactly: each task adds up its own rows
first, so a hot key costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def heavy_hitters(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``key`` with their counts ``n``; ties by key."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col(key)).limit(k)


def sampled_missing_rates(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """``(column_name, sampled, missing_rate)`` from a Bernoulli sample of rows.

    Each row enters the sample independently with probability ``fraction``;
    missing is NULL, or ``''`` for text.  One scan, one aggregate.
    """
    from tablewarden.functions.text import is_missing

    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    types = {f.name: f.dataType for f in df.schema.fields}
    agg = sample.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(is_missing(c, text=isinstance(types[c], T.StringType))).alias(f"m{i}") for i, c in enumerate(df.columns)],
    )
    stacked = agg.select(
        "_n",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("m")) for i, c in enumerate(df.columns)])).alias("s"),
    )
    return stacked.select(
        "s.column_name", F.col("_n").alias("sampled"),
        F.when(F.col("_n") > 0, F.col("s.m") / F.col("_n")).alias("missing_rate"),
    )
