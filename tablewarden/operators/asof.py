"""As-of join: each row with the latest earlier row of another table.

A join on ``key`` and ``earlier <= time`` would pair every row with all earlier
ones.  Here both tables are put in one order per key, and a running count of
the right rows names the latest one that each left row has passed.  The order
is cut into ranges over several tasks (:func:`sequence_within_key`), so a key
may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.ordered import sequence_within_key


def latest_earlier(left: DataFrame, right: DataFrame, key: str, left_id: str, left_time: str, right_time: str) -> DataFrame:
    """``left`` with the columns of the ``right`` row that has its ``key`` and the greatest ``right_time`` up to ``left_time``.

    They are NULL where there is none; a NULL key or time matches none.  ``left_id``
    identifies a left row, ``key`` and ``right_time`` a right one.
    """
    kind = left.schema[left_id].dataType
    events = left.select(key, F.col(left_time).alias("_time"), F.lit(1).alias("_side"), F.col(left_id).alias("_id")).unionByName(
        right.select(key, F.col(right_time).alias("_time"), F.lit(0).alias("_side"), F.lit(None).cast(kind).alias("_id"))
    ).where(F.col(key).isNotNull() & F.col("_time").isNotNull())
    events = events.withColumn("_right", (1 - F.col("_side")).cast("bigint"))
    placed = sequence_within_key(events, [key], ["_time", "_side", "_id"], running=["_right"])
    passed = placed.where("_side = 1 AND _run__right > 0").select(key, F.col("_id").alias(left_id), F.col("_run__right").alias("_nth"))
    named = placed.where("_side = 0").select(key, F.col("_time").alias(right_time), F.col("_run__right").alias("_nth")).join(right, [key, right_time])
    return left.join(passed.join(named, [key, "_nth"]).drop(key, "_nth"), left_id, "left")
