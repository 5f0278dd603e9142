"""Connected components of linked records.

``components_of_links`` alternates two steps until nothing changes.  Each node
looks at its smallest neighbour and itself: the *large star* step links its larger
neighbours to that smallest node, the *small star* step its smaller ones.  Every
tree ends as a star around its smallest node.  Path lengths shrink by a factor
each time, so the number of rounds grows with the logarithm of the longest chain.

Each step is an aggregation with a map-side part and a join that adaptive
execution can broadcast or split.  A graph of fewer than ``2 * TASK_LINKS`` links is
read as one partition, which needs no shuffle at all.  Links are checkpointed to the shared folder
after each round, which bounds the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.session import ensure_checkpoint_dir

#: Links that a task reads at least, so that a small graph doesn't cost a task and files for each shuffle partition.
TASK_LINKS = 1_000_000


def _each(links: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """A row ``(a, b)`` for each of ``pairs`` of columns; unlike a union, this keeps the partitions of ``links``."""
    ends = F.explode(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]))
    return links.select(ends.alias("_ends")).select("_ends.*")


def _large_star(links: DataFrame) -> DataFrame:
    both = _each(links, ("a", "b"), ("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return _each(links.join(smallest, "a"), ("b", "m"), ("a", "m")).where("a != b").distinct()


def components_of_links(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links`` that another is linked to; component = smallest node.

    ``links`` holds pairs of nodes in any order, repeated or not.  Links with a NULL end
    and links of a node to itself say nothing and are left out, so a node without other
    links is absent from the result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    whole = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    stars = whole.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).checkpoint()
    before = None
    while True:
        # A finished round leaves a set of links, so a count and a sum of hashes tell whether the next one changed it.
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
        stars = _small_star(_large_star(stars.coalesce(max(1, now[0] // TASK_LINKS)))).checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def connected_components(memberships: DataFrame, node: str = "node", link: str = "link") -> DataFrame:
    """``(node, component)`` for every node with a link key; component = smallest node id.

    ``memberships`` has one row per (node, link key): nodes that share a key belong
    together, transitively.  NULL keys never link.  Each key links its nodes to its
    smallest one, so a key shared by many records makes no pairs.
    """
    spark = memberships.sparkSession
    ensure_checkpoint_dir(spark)
    keyed = memberships.select(F.col(node).alias("node"), F.col(link).alias("link")).where("node IS NOT NULL AND link IS NOT NULL").checkpoint()
    centres = keyed.groupBy("link").agg(F.min("node").alias("b"))
    found = components_of_links(keyed.join(centres, "link").select(F.col("node").alias("a"), "b"))
    return keyed.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
