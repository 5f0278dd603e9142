"""Completeness profiles of the checked tables and estimates for huge loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewarden.functions.text import is_blank, is_missing
from tablewarden.operators.sketches import heavy_hitters, sampled_missing_rates
from tablewarden.plans.checks import at_literal
from tablewarden.plans.common import read
from tablewarden.session import fresh_dir
from tablewarden.sources.schemas import CHECKED_TABLES, DECLARED


def column_values(df: DataFrame) -> DataFrame:
    """Each distinct value of each column with its number of rows: ``position, value_0, value_1, ..., n``.

    Each data type of the table has a value column, which is NULL in the rows of other types.
    A task holds a short row for each distinct value, however many columns the table has.
    """
    types = list(dict.fromkeys(f.dataType for f in df.schema.fields))
    cells = []
    for i, f in enumerate(df.schema.fields):
        cells += [F.lit(i), *[F.col(f"`{f.name}`") if t == f.dataType else F.lit(None).cast(t) for t in types]]
    names = ["position", *[f"value_{k}" for k in range(len(types))]]
    return df.select(F.stack(F.lit(len(df.columns)), *cells).alias(*names)).groupBy(*names).agg(F.count(F.lit(1)).alias("n"))


def column_profile(table: str, df: DataFrame) -> DataFrame:
    """One row per column: rows, missing, blank, NaN and exact distinct present values.

    All columns of the table are profiled over one scan, from their distinct values.
    """
    values = column_values(df)
    kinds = [(F.col(f.name), f.dataType) for f in values.schema.fields if f.name.startswith("value_")]
    missing = reduce(Column.__and__, [is_missing(c, text=isinstance(t, T.StringType)) for c, t in kinds])
    blank = reduce(Column.__or__, [is_blank(c) for c, t in kinds if isinstance(t, T.StringType)], F.lit(False))
    nan = reduce(Column.__or__, [F.isnan(c) for c, t in kinds if isinstance(t, (T.DoubleType, T.FloatType))], F.lit(False))
    counted = values.groupBy("position").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(missing, F.col("n"))).alias("null_count"),
        F.sum(F.when(blank, F.col("n"))).alias("blank_count"),
        F.sum(F.when(nan, F.col("n"))).alias("nan_count"),
        F.count_if(~missing).alias("distinct_count"),
    )
    # A table without rows has no values, but its columns are listed, too.
    columns = df.sparkSession.range(0, 1, numPartitions=1).select(F.posexplode(F.array(*map(F.lit, df.columns))).alias("position", "column_name"))
    return columns.join(F.broadcast(counted), "position", "left").select(
        F.lit(table).alias("table_name"), "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counted.columns[1:]]
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_profile(t, df) for t, df in tables.items()])


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of every column of the four checked tables."""
    return profile_tables({t: read(spark, root, t) for t in CHECKED_TABLES})


def _profile_sql(table: str, f) -> str:
    c = f'"{f.name}"'
    text = isinstance(f.dataType, T.StringType)
    floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
    missing = f"{c} IS NULL OR {c} = ''" if text else f"{c} IS NULL"
    blank = f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s+$'))" if text else "CAST(0 AS BIGINT)"
    nan = f"count(*) FILTER (WHERE isnan({c}))" if floating else "CAST(0 AS BIGINT)"
    present = f"nullif({c}, '')" if text else c
    return (
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {missing}) AS null_count, {blank} AS blank_count, {nan} AS nan_count, "
        f"count(DISTINCT {present}) AS distinct_count FROM {table}"
    )


# One SELECT per column of the four checked tables, in DuckDB.
COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t, f) for t in CHECKED_TABLES for f in DECLARED[t].fields)

PROFILE_HISTORY_APPEND_SQL = (
    "SELECT TIMESTAMP '2024-02-01 08:30:15' AS profiled_at, * FROM (\n" + COLUMN_NULL_PROFILE_SQL + "\n)"
)


def _profile_key(at) -> str:
    return str(at).replace(" ", "T").replace(":", "")


def append_profile(profile: DataFrame, history_path: str, at) -> DataFrame:
    """Write ``profile`` stamped ``profiled_at = at`` into the history under its own folder.

    The history is partitioned by profile; a rerun for the same ``at``
    replaces that folder only (dynamic partition overwrite), so one copy is
    kept and other profiles stay.
    """
    stamped = profile.select(at_literal(at).alias("profiled_at"), *profile.columns).withColumn("profile", F.lit(_profile_key(at)))
    (stamped.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("profile").parquet(history_path))
    return stamped.drop("profile")


def read_profile_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.option("basePath", history_path).parquet(history_path).drop("profile")


def profile_history_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the profile of 2024-02-01 08:30:15 to a history and read it back."""
    path = fresh_dir(spark, "profile-history")
    at = "2024-02-01 08:30:15"
    profile = column_null_profile(spark, root)
    append_profile(profile, path, at)
    history = read_profile_history(spark, path)
    return history.where(F.col("profiled_at") == at_literal(at)).select(
        "profiled_at", "table_name", "column_name", "row_count", "null_count", "blank_count", "nan_count", "distinct_count"
    )


# -- estimates ------------------------------------------------------------------------------------
def distinct_contracts_per_month(receipts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL contract_id per load month (HyperLogLog++, relative error ``rsd``)."""
    return receipts.groupBy(F.trunc(F.to_date("loaded_at"), "month").alias("load_month")).agg(
        F.approx_count_distinct("contract_id", rsd).alias("contracts")
    )


def receipt_contracts_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_contracts_per_month(read(spark, root, "receipt_base"))


DISTINCT_CONTRACTS_PER_MONTH_EXACT_SQL = """
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, count(DISTINCT contract_id) AS contracts
FROM receipt_base GROUP BY 1
"""

QUANTILES = (("p01", 0.01), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99))


def profit_quantiles(receipts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of budget_profit per currency (rank error at most ``n / accuracy``)."""
    values = receipts.where(F.col("budget_profit").isNotNull() & ~F.isnan("budget_profit"))
    q = F.percentile_approx("budget_profit", [p for _, p in QUANTILES], accuracy)
    return values.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "currency", "n", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUANTILES)]
    )


def budget_profit_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return profit_quantiles(read(spark, root, "receipt_base"))


def receipt_heavy_contracts_approx(spark: SparkSession, root: str) -> DataFrame:
    """The 20 contracts with the most receipts."""
    top = heavy_hitters(read(spark, root, "receipt_base"), "contract_id", 20)
    return top.select("contract_id", F.col("n").alias("receipts"))


def null_rate_sample_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value rate of each receipt column from a 1% Bernoulli sample."""
    return sampled_missing_rates(read(spark, root, "receipt_base"), 0.01)
