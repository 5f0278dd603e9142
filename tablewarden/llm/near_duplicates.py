"""Near-duplicate documents by MinHash with tensored banding.

Banding needs many tables, each keyed by several minima of hashed shingles.  Instead
of fresh minima for each table, two small collections of bands are computed, and each
pair of a band of the first and one of the second keys a table: BANDS * BANDS tables
from 2 * BANDS bands, so minima grow with the square root of the tables.

Documents with equal sets are one node.  Candidates are confirmed on the full sets of
their whole texts, and links are followed to components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.llm.shingles import SIMILAR, shingle_sets, similar_pairs
from tablewarden.llm.words import mix, text_columns
from tablewarden.operators.components import components_of_links
from tablewarden.session import ensure_checkpoint_dir

#: Bands in each of the two collections and minima in a band.  Two documents that share
#: 75 % of their shingles meet in a table with probability (1 - (1 - 0.75**2)**10)**2 > 0.999.
BANDS, MINIMA = 10, 2

#: Bits of a set's parity sketch.  Each bit tells whether an odd number of shingles fall on it, so two
#: sketches differ in at most as many bits as there are shingles that only one of the two sets holds.
SKETCH_BITS = 1024
_SKETCH = [f"s{i}" for i in range(SKETCH_BITS // 64)]

_FACTORS = mix(np.arange(1, 2 * BANDS * MINIMA + 1, dtype=np.uint64)) | np.uint64(1)


def _signatures(texts: pa.Array) -> list:
    """Size and fingerprint of each text's set, its bands and the words of its sketch."""
    sets, offsets = shingle_sets(texts)
    size = np.diff(offsets)
    filled = np.flatnonzero(size)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets), dtype=np.uint64)])
    node = mix(total[offsets[1:]] - total[offsets[:-1]]) ^ size.astype(np.uint64)
    bands = np.zeros((len(texts), 2 * BANDS), np.uint64)
    for i, factor in enumerate(_FACTORS):
        if len(filled):
            least = np.minimum.reduceat(sets * factor, offsets[:-1][filled])
            bands[filled, i // MINIMA] = mix(bands[filled, i // MINIMA] + least + np.uint64(i))
    starts = np.arange(0, bands.size + 1, 2 * BANDS, dtype=np.int32)
    sketch = np.zeros((len(_SKETCH), len(texts)), np.uint64)
    bit = sets % np.uint64(SKETCH_BITS)
    np.bitwise_xor.at(sketch, ((bit >> np.uint64(6)).astype(np.int64), np.repeat(np.arange(len(texts)), size)), np.uint64(1) << (bit & np.uint64(63)))
    return [size, pa.array(node.view(np.int64), mask=size == 0), pa.ListArray.from_arrays(starts, bands.ravel().view(np.int64)), *sketch.view(np.int64)]


def _tables(nodes: DataFrame) -> DataFrame:
    """``(key, node, i, j)``: the tables in which a node meets another, and the two bands that key each.

    A table is keyed by a band of each collection, so bands that no other node has are
    dropped before bands are paired.
    """
    bands = nodes.select("node", F.posexplode("bands").alias("i", "band"))
    met = bands.groupBy("i", "band").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("i", "band")
    side = F.struct("i", "band")
    both = bands.join(met, ["i", "band"]).groupBy("node").agg(
        F.collect_list(F.when(F.col("i") < BANDS, side)).alias("x"), F.collect_list(F.when(F.col("i") >= BANDS, side)).alias("y")
    )
    pairs = both.select("node", F.explode("x").alias("x"), "y").select("node", "x", F.explode("y").alias("y"))
    return pairs.select(F.xxhash64("x", "y").alias("key"), "node", F.col("x.i").alias("i"), F.col("y.i").alias("j"))


def _alike(x: str, y: str) -> str:
    """Whether the sizes and sketches of nodes ``x`` and ``y`` allow the similarity; true for all similar ones."""
    differ = " + ".join(f"bit_count({x}.{s} ^ {y}.{s})" for s in _SKETCH)
    sizes = f"100 * least({x}.n, {y}.n) >= {SIMILAR} * greatest({x}.n, {y}.n)"
    return f"{sizes} AND {100 + SIMILAR} * ({differ}) <= {100 - SIMILAR} * ({x}.n + {y}.n)"


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of nodes ``(a, b)`` whose whole texts are similar enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.join(ends, "node").select("node", "one.doc_id", "one.text_key")
    keyed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text")
    found = keyed.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    texts = found.groupBy("node").agg(F.first("text").alias("text")).checkpoint()
    left, right = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return similar_pairs(pairs.join(left, "a").join(right, "b")).checkpoint()


def _candidates(tables: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node with the smallest and the largest node of each of its tables, where they may be similar.

    Nodes are fingerprints, so these two are random members, and mostly the same ones in
    all tables that a group of near copies shares.
    """
    ends = tables.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    met = tables.join(ends, "key").select("node", F.explode(F.array("least", "most")).alias("end")).where("node != end")
    pairs = met.select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct()
    x, y = (nodes.select(F.col("node").alias(end), F.struct("n", *_SKETCH).alias(side)) for end, side in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").where(_alike("x", "y")).select("a", "b")


def _mixed_tables(tables: DataFrame, found: DataFrame) -> DataFrame:
    """``key, node, i, j, component, main`` of the tables that hold several components; ``main`` is the largest."""
    placed = tables.join(found, "node", "left").select("key", "node", "i", "j", F.coalesce("component", "node").alias("component")).checkpoint()
    counts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("c"))
    mixed = counts.groupBy("key").agg(F.max_by("component", F.struct("c", "component")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    return placed.join(mixed.select("key", "main"), "key").checkpoint()


def _missed(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs that share a table but not yet a component, and may be similar enough.

    Members outside a table's largest component are paired with those of other
    components, and only in the first table that both are in.
    """
    bands = F.transform("bands", lambda b: b.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
    known = members.join(nodes.select("node", "n", bands.alias("bands"), *_SKETCH), "node")
    x = known.where("component != main").alias("x")
    new = "x.key = y.key AND y.component != x.component AND (y.component = y.main OR x.node < y.node)"
    # Bands of different places never agree, so common ones before place i (or j) mean an earlier table.
    parts = (("1", "y.i"), (f"{BANDS + 1}", f"y.j - {BANDS}"))
    earlier = " OR ".join(f"arrays_overlap(slice(x.bands, {a}, {n}), slice(y.bands, {a}, {n}))" for a, n in parts)
    pairs = x.join(known.alias("y"), F.expr(f"{new} AND {_alike('x', 'y')} AND NOT ({earlier})"))
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    Documents that share at least 75 % of all their five-word shingles are linked, and
    ``component_id`` is the smallest ``doc_id`` that links reach; that document is ``kept``.
    Null texts and texts without words are linked with nothing.  ``text_key`` tells rows
    that repeat a ``doc_id`` apart.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    schema = ", ".join(["n_shingles long, node long, bands array<long>", *(f"{s} long" for s in _SKETCH)])
    signed = text_columns(docs.withColumn("text_key", F.xxhash64("text")), schema, _signatures, ["doc_id", "text_key"]).checkpoint()
    same = [F.first("n_shingles").alias("n"), *(F.first(c).alias(c) for c in ["bands", *_SKETCH])]
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("one"), F.min("doc_id").alias("least_id"), *same).checkpoint()
    tables = _tables(nodes).checkpoint()
    links = _confirmed(_candidates(tables, nodes).checkpoint(), nodes, docs)
    first = components_of_links(links)
    more = _confirmed(_missed(_mixed_tables(tables, first), nodes).checkpoint(), nodes, docs)
    found = components_of_links(first.toDF("a", "b").union(more))
    member = nodes.select("node", "least_id").join(found, "node")
    smallest = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = nodes.join(member.join(smallest, "component").select("node", "component_id"), "node", "left").select("node", F.coalesce("component_id", "least_id").alias("component_id")).checkpoint()
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.drop("bands", *_SKETCH).join(groups, "node", "left").select("doc_id", "text_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; all without words stay."""
    # Hashes are never null, so rows are joined and counted in the same partitions and move only once.
    groups = near_duplicate_groups(docs).where("kept").groupBy(F.xxhash64("doc_id").alias("_doc"), F.col("text_key").alias("_text")).agg(F.max("n_shingles").alias("_n"))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), F.xxhash64(docs["doc_id"]).alias("_doc"), F.xxhash64(docs["text"]).alias("_text"))
    joined = keyed.join(groups, ["_doc", "_text"])
    first = F.row_number().over(Window.partitionBy("_doc", "_text").orderBy(F.lit(1)))
    return joined.withColumn("_first", first).where("_first = 1 OR _n = 0").select("_row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet")).drop("text_key")
