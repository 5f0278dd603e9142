"""Near-duplicate embeddings with small-world graphs.

Equal vectors are one node.  Nodes are dealt to shards by hash, and each shard builds a
hierarchical navigable small-world graph: every node links to diverse near ones, and few
nodes also lie on sparser upper levels, from where a search descends.  All nodes are then
searched in every shard by beam search.  A query whose beam is full of links gets a wider
one, and a sample of queries is compared with exact search: while it finds too few links,
all beams are widened.  Links are confirmed by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.components import components_of_links
from tablewarden.session import ensure_checkpoint_dir

SIMILAR = 0.95
#: Bytes of vectors in a shard, and the least queries that are worth a copy of its graph.
SHARD_BYTES, BLOCK_ROWS = 16 << 20, 8192
#: Copies of graphs for each core, at most.
COPIES = 4
#: Links of a node (twice as many on the lowest level), and beams while building and searching.
LINKS, BUILD_BEAM, BEAM = 12, 48, 32
#: Queries of a batch that are searched exactly, and the share of links that must be found: of all, and on average for a query.
AUDITED, RECALL, MEAN_RECALL = 64, 0.995, 0.98
#: Queries searched at once, and nodes that each expands at once.
_TOGETHER, _EXPAND = 256, 4


class Graph:
    """Small-world graph of unit vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        n = len(vectors)
        level = np.floor(-np.log(np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
        self.order = np.argsort(-level, kind="stable")  # upper levels first, so that a level is a prefix
        self.sizes = [int((level >= k).sum()) for k in range(int(level.max(initial=0)) + 1)]
        self.links = [np.full((size, LINKS * (2 if k == 0 else 1)), -1, np.int32) for k, size in enumerate(self.sizes)]
        self.ranked = vectors[self.order].astype(np.float32)
        self.marks = None
        done = min(n, 1)
        while done < n:
            stop = min(n, done + max(16, min(1024, done // 2)))
            self._insert(np.arange(done, stop))
            done = stop

    def _insert(self, new: np.ndarray) -> None:
        done = int(new[0])
        for k in range(len(self.sizes) - 1, -1, -1):
            own = new[new < self.sizes[k]]
            if not len(own):
                continue
            near, _ = self._search(self.ranked[own], BUILD_BEAM, k, limit=done)
            among = self.ranked[own] @ self.ranked[own].T
            np.fill_diagonal(among, -2)
            peers = own[np.argsort(-among, axis=1)[:, :LINKS]]
            if len(own) == 1:
                peers = np.full((1, 1), -1)
            self.links[k][own, :LINKS] = self._diverse(own, np.hstack([near, peers]), LINKS)
            self._link_back(own, k)

    def _diverse(self, own: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of each node's near ones, nearest first, skipping those nearer to a chosen one; then the nearest skipped."""
        out = np.full((len(own), most), -1, np.int32)
        for a in range(0, len(own), _TOGETHER):
            mine, ids = own[a : a + _TOGETHER], near[a : a + _TOGETHER]
            sims = np.where((ids >= 0) & (ids != mine[:, None]), np.einsum("qcd,qd->qc", self.ranked[ids], self.ranked[mine]), -2)
            order = np.argsort(-sims, axis=1, kind="stable")
            ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
            sims[:, 1:][ids[:, 1:] == ids[:, :-1]] = -2
            between = np.einsum("qcd,qed->qce", self.ranked[ids], self.ranked[ids])
            chosen = np.zeros(ids.shape, bool)
            for c in range(ids.shape[1]):
                closer = (chosen & (between[:, c] > sims[:, c, None])).any(1)
                chosen[:, c] = ~closer & (sims[:, c] > -2) & (chosen.sum(1) < most)
            rank = np.argsort(np.where(chosen, 0, np.where(sims > -2, 1, 2)), axis=1, kind="stable")[:, :most]
            kept = np.where(np.take_along_axis(sims, rank, 1) > -2, np.take_along_axis(ids, rank, 1), -1)
            out[a : a + _TOGETHER, : kept.shape[1]] = kept
        return out

    def _link_back(self, own: np.ndarray, k: int) -> None:
        table = self.links[k]
        source, target = np.repeat(own, table.shape[1]), table[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        width = min(int(counts.max(initial=0)), 64)
        place = np.arange(len(target)) - np.repeat(first, counts)
        added = np.full((len(nodes), width), -1)
        fits = place < width
        added[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        table[nodes] = self._diverse(nodes, np.hstack([table[nodes], added]), table.shape[1])

    def _search(self, queries: np.ndarray, beam: int, lowest: int = 0, limit: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        ids, sims = np.full((len(queries), beam), -1), np.full((len(queries), beam), -2, np.float32)
        for a in range(0, len(queries), _TOGETHER):
            part = queries[a : a + _TOGETHER]
            entry = np.zeros((len(part), 1), np.int64)
            for k in range(len(self.sizes) - 1, lowest - 1, -1):
                found, near = self._beam(part, entry, beam if k == lowest else 4, k, self.sizes[k] if limit is None else min(limit, self.sizes[k]))
                entry = np.where(found >= 0, found, 0)
            ids[a : a + _TOGETHER], sims[a : a + _TOGETHER] = found, near
        return ids, sims

    def _marks(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Marks of visited nodes, kept for all searches: a node is visited if it has the number of this search."""
        if self.marks is None or self.marks[2] == 255:
            shape = (_TOGETHER, len(self.ranked) + 1)
            self.marks = (np.zeros(shape, np.uint8), np.zeros(shape, np.int16), 0)
        self.marks = (*self.marks[:2], self.marks[2] + 1)
        return self.marks

    def _beam(self, queries: np.ndarray, entry: np.ndarray, beam: int, k: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Best ``beam`` nodes of a level that the search reaches from ``entry``."""
        q = len(queries)
        rows = np.arange(q)[:, None]
        seen, claim, now = self._marks()
        seen[:, size] = now
        ids, sims = np.full((q, beam), -1), np.full((q, beam), -2, np.float32)
        open_ = np.zeros((q, beam), bool)
        new = entry
        while True:
            new = np.where((new >= 0) & (new < size), new, size)
            claim[rows, new] = np.arange(new.shape[1])
            fresh = (seen[rows, new] != now) & (claim[rows, new] == np.arange(new.shape[1]))
            seen[rows, new] = now
            near = np.full(new.shape, -2, np.float32)
            at, column = np.nonzero(fresh)
            near[at, column] = np.einsum("nd,nd->n", self.ranked[new[at, column]], queries[at])
            ids, sims, open_ = np.hstack([ids, np.where(fresh, new, -1)]), np.hstack([sims, near]), np.hstack([open_, fresh])
            order = np.argsort(-sims, axis=1, kind="stable")[:, :beam]
            ids, sims, open_ = (np.take_along_axis(x, order, 1) for x in (ids, sims, open_))
            if not open_.any():
                return ids, sims
            step = np.argsort(~open_, axis=1, kind="stable")[:, :_EXPAND]
            chosen = np.take_along_axis(open_, step, 1)
            np.put_along_axis(open_, step, False, 1)
            picked = np.where(chosen, np.take_along_axis(ids, step, 1), 0)
            new = np.where(chosen[:, :, None], self.links[k][picked], -1).reshape(q, -1)

    def links_of(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Query and node of each pair whose similarity is ``least`` or more."""
        queries, n = queries.astype(np.float32), len(self.ranked)
        audit = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
        exact = queries[audit] @ self.ranked.T >= least
        beam = BEAM
        while True:
            rows, nodes, waiting, width = [], [], np.arange(len(queries)), min(beam, n)
            while len(waiting):
                if width >= n:
                    at, found = np.nonzero(queries[waiting] @ self.ranked.T >= least)
                    full = np.zeros(0, int)
                else:
                    ids, sims = self._search(queries[waiting], width)
                    full = np.flatnonzero(sims[:, -1] >= least)
                    hits = sims >= least
                    hits[full] = False
                    at, column = np.nonzero(hits)
                    found = ids[at, column]
                rows.append(waiting[at])
                nodes.append(found)
                waiting, width = waiting[full], min(4 * width, n)
            row, node = np.concatenate(rows), np.concatenate(nodes)
            share = np.bincount(row, minlength=len(queries))[audit][exact.any(1)] / exact.sum(1)[exact.any(1)]
            audited = np.isin(row, audit).sum()
            if beam >= n or audited >= RECALL * exact.sum() and share.sum() >= MEAN_RECALL * len(share):
                return row, self.order[node]
            beam *= 2


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build(table: pa.Table) -> pa.Table:
    import pickle

    table = table.sort_by("node")
    unit = _unit(_matrix(table["embedding"]))
    graph = Graph(unit)
    graph.ranked = graph.marks = None  # made again where the graph is used
    content = pickle.dumps((table["node"].to_numpy(), table["copies"].to_numpy(), unit, graph))
    return pa.table({"shard": table["shard"][:1], "graph": pa.array([content], pa.large_binary()).cast(pa.binary())})


def _search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of queries with the graph of the shard that comes before them."""
    import pickle

    name, shard = None, ()
    for batch in batches:
        # A batch can hold the end of one shard's queries and the beginning of another's.
        graphs = np.flatnonzero(batch.column("graph").is_valid().to_numpy(zero_copy_only=False)).tolist()
        cuts = sorted({0, *graphs, batch.num_rows})
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            if a in graphs:
                name, shard = part.column("name")[0], pickle.loads(part.column("graph")[0].as_buffer())
                shard[3].ranked = shard[2][shard[3].order].astype(np.float32)
                part = part.slice(1)
            # A shard without vectors has no graph.
            part = part.filter(pc.equal(part.column("name"), name)) if name else part.slice(0, 0)
            if part.num_rows:
                yield _links(part.column("node").to_numpy(), _matrix(part.column("embedding")), *shard)


def _links(own: np.ndarray, queries: np.ndarray, nodes: np.ndarray, copies: np.ndarray, others: np.ndarray, graph: Graph) -> pa.RecordBatch:
    """Number of links by query, and links enough to connect the same nodes."""
    unit = _unit(queries)
    row, at = graph.links_of(unit, SIMILAR - 1e-5)
    sure = np.concatenate([np.einsum("nd,nd->n", unit[row[i : i + 65536]], others[at[i : i + 65536]]) >= SIMILAR for i in range(0, len(row), 65536)] or [np.zeros(0, bool)])
    sure &= own[row] != nodes[at]
    row, at = row[sure], at[sure]
    counts = np.bincount(row, copies[at], len(own)).astype(np.int64)
    # Everything that hangs together gets the least node; one link to it for each node is enough.
    names, place = np.unique(np.concatenate([own[row], nodes[at]]), return_inverse=True)
    a, b = place[: len(row)], place[len(row) :]
    label = np.arange(len(names))
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            break
        label = least
    linked = np.flatnonzero(counts)
    return pa.RecordBatch.from_pydict({
        "node": pa.array(np.concatenate([own[linked], names])),
        "n_links": pa.array(np.concatenate([counts[linked], np.zeros(len(names), np.int64)])),
        "other": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(names[label], pa.int64())]),
    })


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding``).

    Vectors with a cosine of 0.95 or more are linked.  ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest ``vec_id`` that links reach, and that
    vector is ``kept``.  Vectors that are null, empty or zero, or hold a null, NaN or infinity,
    are linked with nothing, nor are vectors of different lengths.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    values = F.col("embedding").cast("array<double>")
    sound = F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(values, lambda x: x != 0), F.lit(False))
    keyed = vectors.select("vec_id", F.when(sound, values).alias("embedding")).withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding"))).checkpoint()
    nodes = keyed.where("node IS NOT NULL").groupBy("node").agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id")).withColumn("size", F.size("embedding")).checkpoint()
    total, size = nodes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = max(1, -(-8 * size // SHARD_BYTES))
    # Every query visits every shard; a shard's queries are dealt to several tasks while there are cores for them.
    blocks = max(1, min(-(-total // BLOCK_ROWS), COPIES * vectors.sparkSession.sparkContext.defaultParallelism // shards))

    dealt = nodes.withColumn("shard", F.struct("size", F.pmod(F.xxhash64("node"), F.lit(shards)).alias("at")))
    graphs = dealt.select("shard", "node", "copies", "embedding").repartition(4 * shards, "shard").groupBy("shard").applyInArrow(_build, "shard struct<size: int, at: bigint>, graph binary").checkpoint()
    copied = graphs.select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "graph")
    asked = nodes.select("node", "embedding", "size", F.pmod(F.xxhash64(F.lit(1), "node"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("at"))
    rows = copied.unionByName(asked.select(F.struct("size", "at").alias("shard"), "block", "node", "embedding"), allowMissingColumns=True)
    met = rows.repartition(shards * blocks, "shard", "block").sortWithinPartitions("shard", "block", F.col("graph").isNull()).select(F.xxhash64("shard", "block").alias("name"), "graph", "node", "embedding")
    found = met.mapInArrow(_search_all, "node long, n_links long, other long").checkpoint()

    counts = found.groupBy("node").agg(F.sum("n_links").alias("n"))
    components = components_of_links(found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = nodes.join(components, "node", "left").join(counts, "node", "left").select("node", "least_id", F.coalesce("component", "node").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links")).checkpoint()
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    final = named.join(least, "component").select("node", "links", "component_id").checkpoint()
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return keyed.drop("embedding").join(final, "node", "left").select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
