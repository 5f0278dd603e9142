"""Shared plumbing of the jobs: reading warehouse tables and the work store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators.tables import TableStore
from tablewarden.session import ensure_checkpoint_dir, fresh_dir
from tablewarden.sources.links import scan_linked, warehouse_link
from tablewarden.sources.schemas import CHECKED_TABLES


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A warehouse table read through the warehouse link with its declared schema."""
    return scan_linked(spark, table, warehouse_link(root))


def register_checked_tables(spark: SparkSession, root: str, overrides: dict | None = None) -> dict[str, DataFrame]:
    """Temporary views of the four checked tables, for rules written in SQL."""
    frames = {}
    for name in CHECKED_TABLES:
        df = (overrides or {}).get(name)
        if df is None:
            df = read(spark, root, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A fresh table store under the shared work folder for one run of a job."""
    ensure_checkpoint_dir(spark)
    return TableStore(spark, fresh_dir(spark, label))
