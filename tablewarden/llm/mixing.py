"""Mix sources to target weights by weighted fair queueing.

The documents of each source queue in a shuffled order.  A document's virtual
finish time is the number of its source's words up to and including it, divided
by the source's weight; a second copy of the source queues behind the first.
Taking documents in order of finish time serves every source at its weight, and
a source whose copies run out leaves its share to the others.  The order is cut
where the budget is used up.

Only DataFrame operations are used.  No source is ever held by one task: a
source of n documents is shuffled into about sqrt(n) buckets, and virtual time
is cut into about as many ranges, so that running sums are taken inside small
groups and carried on from a short table of group totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.llm.words import WORD_PATTERN
from tablewarden.session import ensure_checkpoint_dir

#: Weights given to the sources in order of their names, over and over.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words to take, as a share of all words.
BUDGET = 1.5
#: How often a document may be taken.
COPIES = 2


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def shuffle_key(seed: int) -> Column:
    """Place of a document in its source's shuffled order; depends on its content alone."""
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, copies: int = COPIES) -> DataFrame:
    """``source, lane, weight, source_size, n_docs, n_all, target, level, total``: the words each source should give.

    Sources get ``weights`` in order of their names by code point, null last.  The
    budget is shared by weight; a target stops at ``copies`` times the source's size
    and leaves the excess to the others.  ``level`` is the virtual time at which this
    holds: a source gives ``weight * level`` words or all its copies.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("full") / F.col("weight"), "lane")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    return (
        sources.withColumn("lane", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("lane") - 1) % len(weights) + 1))
        .withColumn("full", F.col("source_size") * F.lit(float(copies)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(budget))
        .withColumn("spent", F.sum("full").over(filling) - F.col("full"))
        .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight"))
        # The shared level rises while sources fill up and falls after the first that doesn't.
        .withColumn("level", F.max((F.col("total") - F.col("spent")) / F.col("open")).over(everything))
        .withColumn("target", F.least("full", F.col("weight") * F.col("level")))
        .withColumn("n_all", F.sum("n_docs").over(everything))
        .select("source", "lane", "weight", "source_size", "n_docs", "n_all", "target", "level", "total")
    )


def mix_order(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, copies: int = COPIES, seed: int = 7) -> DataFrame:
    """One row for each document and copy in the queue, with ``finish`` and whether it is ``taken``.

    ``docs`` needs ``doc_id, source, text``; other columns are ignored.  Columns:
    ``doc_id, source, key, size, source_size, target, lane, bucket, place, copy, finish, taken``.
    ``(lane, bucket, place)`` names a row of ``docs``, so repeated rows stay apart.  Null
    and empty texts have size 0 and cost nothing; an empty table gives an empty result.
    Order the taken rows by ``finish`` to read them in the order of the mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), shuffle_key(seed).alias("key")).checkpoint()
    lanes = source_targets(sized, weights, budget, copies)
    laned = (
        sized.withColumnRenamed("source", "of")
        .join(lanes, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("bucket", F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * F.ceil(F.sqrt("n_docs"))))
    )

    inside = Window.partitionBy("lane", "bucket").orderBy("key", "doc_id", "size")
    placed = laned.withColumn("place", F.row_number().over(inside)).withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    before = Window.partitionBy("lane").orderBy("bucket")
    buckets = laned.groupBy("lane", "bucket").agg(F.sum("size").alias("words")).withColumn("before", F.sum("words").over(before) - F.col("words"))
    finish = (F.col("copy") * F.col("source_size") + F.col("before") + F.col("upto")) / F.col("weight")
    # Even ranges of virtual time up to the level, then ever wider ones.
    level, ranges = F.greatest("level", F.lit(1e-9)), F.ceil(F.sqrt("n_all"))
    queued = (
        placed.join(buckets.drop("words"), ["lane", "bucket"])
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        .withColumn("finish", finish)
        .withColumn("range", F.floor(ranges * F.when(F.col("finish") <= level, F.col("finish") / level).otherwise(1 + F.log(F.greatest(F.col("finish") / level, F.lit(1.0))))))
        .select("doc_id", "source", "key", "size", "source_size", "target", "total", "lane", "bucket", "place", "copy", "finish", "range")
        .checkpoint()
    )
    earlier = Window.orderBy("range")
    ranges = queued.groupBy("range").agg(F.sum("size").alias("words")).select("range", (F.sum("words").over(earlier) - F.col("words")).alias("served"))
    order = Window.partitionBy("range").orderBy("finish", "lane", "copy", "bucket", "place").rowsBetween(Window.unboundedPreceding, 0)
    return (
        queued.withColumn("within", F.sum("size").over(order))
        .join(ranges, "range")
        .withColumn("taken", F.col("served") + F.col("within") <= F.col("total"))
        .drop("total", "range", "within", "served")
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, copies: int = COPIES, seed: int = 7) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, with its own columns."""
    same = Window.partitionBy("_key", "_id").orderBy(F.lit(1))
    taken = mix_order(docs, weights, budget, copies, seed).where("taken").groupBy("lane", "bucket", "place").agg(
        F.first("key").alias("_key"), F.coalesce(F.first("doc_id").cast("string"), F.lit("")).alias("_id"), F.count(F.lit(1)).alias("_copies")
    ).withColumn("_same", F.row_number().over(same)).select("_key", "_id", "_same", "_copies")
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), shuffle_key(seed).alias("_key"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"))
    numbered = keyed.withColumn("_same", F.row_number().over(same))
    copied = numbered.join(taken, ["_key", "_id", "_same"]).select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return copied.select("_row.*")


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them, beside its source's target."""
    order = mix_order(spark.read.parquet(f"{root}/documents.parquet"))
    return order.groupBy("lane", "bucket", "place").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("source").alias("source"),
        F.first("size").alias("size"),
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken"),
    ).drop("lane", "bucket", "place")
