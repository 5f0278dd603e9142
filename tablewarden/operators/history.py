"""Version histories (type-2 slowly changing dimensions) from a table and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.ordered import sequence_within_key


def versions_from_events(
    events: DataFrame, key: str, order: list[str], opens_version: str, ts: str, value_columns: list[str]
) -> DataFrame:
    """Number the version-opening events of each key and give each its validity.

    ``events`` are the ordered events of each key (an initial state and its
    changes).  Every event ends the open version at its ``ts``; the events
    where ``opens_version`` is true open a new one.  The numbering is
    skew-safe (see :func:`sequence_within_key`): a key with a third of all
    events is spread over several tasks.  Returns one row per
    opened version with ``version`` (1, 2, ...), ``valid_from`` and
    ``valid_to`` (NULL while open).
    """
    seq = sequence_within_key(
        events.withColumn("_open_n", F.col(opens_version).cast("int")), [key], order, lead=[ts], running=["_open_n"]
    )
    opened = seq.where(F.col(opens_version))
    return opened.select(
        key, F.col("_run__open_n").cast("int").alias("version"), *value_columns,
        F.col(ts).alias("valid_from"), F.col(f"_lead_{ts}").alias("valid_to"),
    )
