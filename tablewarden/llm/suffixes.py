"""Passages that several documents share, found with a sparse suffix array.

A full suffix array holds a suffix for each word.  This one keeps only the suffixes that
start where the fingerprint of five words is the least of WINDOW neighbours.  The choice
depends on the words alone, so copies of a passage keep the same suffixes, and any
passage of MIN_WORDS words keeps one with HEAD words of the passage before it ends.
Suffixes are sorted by those HEAD words over all tasks.  A suffix that begins like the one
before it, of another document, marks a match; matches are then extended to the left and
right on the texts themselves.

The document before may share the HEAD words only, and one further up the whole passage.
So where a shared head stands in a run of words of the least length that no match covers,
the run itself is sorted the same way.  The first document that holds a run always takes
part, as nothing before it can cover the run, so no later one is missed.

The sort orders equal suffixes by document, so a passage shared by any number of
documents is spread over tasks and makes one match for each document, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.llm.words import Words, runs_of, sliced, text_columns, words_of
from tablewarden.session import ensure_checkpoint_dir

#: Shortest passage to report.
MIN_WORDS = 50
#: Neighbouring positions of which one starts a suffix, and the words by which suffixes are sorted.
WINDOW = 26
HEAD = MIN_WORDS - WINDOW + 1
GRAM = 5

_MATCH, _OPEN, _LAST = 0, 1, 2


def _starts(words: Words) -> np.ndarray:
    """Where the suffix starts that is kept for the WINDOW positions from each word on."""
    grams, whole = runs_of(words, GRAM)
    grams[~whole] = np.iinfo(np.uint64).max
    if len(grams) < WINDOW:
        return np.zeros(0, np.int64)
    return np.lib.stride_tricks.sliding_window_view(grams, WINDOW).argmin(1) + np.arange(len(grams) - WINDOW + 1)


def _suffixes(texts: pa.Array) -> list:
    """Heads of each text's kept suffixes, each once."""
    words = words_of(texts)
    heads, complete = runs_of(words, HEAD)
    at = _starts(words)
    last = np.repeat(words.first[1:], np.diff(words.first))[: len(at)]
    chosen = np.zeros(len(heads), bool)
    chosen[at[np.arange(len(at)) + WINDOW <= last]] = True
    chosen &= complete
    return [[np.unique(heads[a:b][chosen[a:b]]).view(np.int64) for a, b in zip(words.first, words.first[1:])]]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes: each with the last one of another document that has its head.

    What a partition's first suffixes would match lies in the partition before, so they
    are passed on as open, and each partition's last suffix with them.
    """
    part = TaskContext.get().partitionId()
    before = None  # the last suffix of another document, then the last suffix
    schema = pa.schema([("kind", pa.int32()), ("part", pa.int32()), ("head", pa.int64()), ("doc_key", pa.int64()), ("other_key", pa.int64())])

    def rows(kind: int, own: np.ndarray, other: np.ndarray, has: np.ndarray) -> pa.RecordBatch:
        fixed = [pa.array(np.full(len(own), x, np.int32)) for x in (kind, part)]
        return pa.RecordBatch.from_arrays([*fixed, pa.array(own[:, 0]), pa.array(own[:, 1]), pa.array(other[:, 1], mask=~has)], schema=schema)

    first = True
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.stack([batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in ("head", "doc_key")], 1)
        table = new if before is None else np.vstack([before, new])
        skip = len(table) - len(new)
        begins = np.ones(len(table), bool)
        begins[1:] = (table[1:] != table[:-1]).any(1)
        other = np.maximum.accumulate(np.where(begins, np.arange(len(table)), 0)) - 1
        has = (other >= 0) & (table[other, 0] == table[:, 0])
        if first:
            start = table[0, 0]
            first = False
        open_ = ~has & (table[:, 0] == start)
        own = np.arange(len(table)) >= skip
        yield rows(_MATCH, table[own & has], table[other[own & has]], np.ones((own & has).sum(), bool))
        yield rows(_OPEN, table[own & open_], table[own & open_], np.zeros((own & open_).sum(), bool))
        before = np.stack([table[other[-1]], table[-1]]) if has[-1] else table[-1:]
    if before is not None:
        yield rows(_LAST, before[-1:], before[:1], np.array([len(before) == 2]))


def _matches(suffixes: DataFrame) -> DataFrame:
    """``head, doc_key, other_key`` of each suffix and its match."""
    order = ["head", "doc_id", "doc_key"]
    schema = "kind int, part int, head long, doc_key long, other_key long"
    compared = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).select("head", "doc_key").mapInArrow(_neighbours, schema).checkpoint()
    inside = compared.where(f"kind = {_MATCH}").select("head", "doc_key", "other_key")
    # The first partition that ends with a head holds the head's first document.
    last = compared.where(f"kind = {_LAST}").groupBy("head").agg(F.min(F.struct("part", "doc_key", "other_key")).alias("last"))
    other = F.when(F.col("doc_key") == F.col("last.doc_key"), F.col("last.other_key")).otherwise(F.col("last.doc_key"))
    across = compared.where(f"kind = {_OPEN}").drop("other_key").join(last, "head").where("part > last.part").select("head", "doc_key", other.alias("other_key"))
    return inside.union(across.where("other_key IS NOT NULL"))


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common before they first differ."""
    size, done, step = min(len(a), len(b)), 0, 64
    while done < size:
        differ = a[done : min(done + step, size)] != b[done : min(done + step, size)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return size


def cover(a: np.ndarray, b: np.ndarray, heads: tuple[np.ndarray, np.ndarray], shared: np.ndarray, head: int, min_words: int) -> Iterator[tuple[int, int, int]]:
    """Equal passages of the words ``a`` and ``b``: start and end in ``a``, start in ``b``.

    ``heads`` are the fingerprints of ``head`` words from each word of ``a`` and ``b`` on, and
    ``shared`` those to extend.  Each is compared where ``b`` has it first, and not at all if it
    lies in the passage before, so repeated words make a few long passages.
    """
    shared = np.unique(shared)
    place = [np.minimum(np.searchsorted(shared, own), len(shared) - 1) for own in heads]
    at, other = (np.flatnonzero(shared[p] == own) for p, own in zip(place, heads))
    first = np.zeros(len(shared), np.int64)
    names, index = np.unique(place[1][other], return_index=True)
    first[names] = other[index]
    end = 0
    for i, j in zip(at.tolist(), first[place[0][at]].tolist()):
        if i + head <= end:
            continue
        back, ahead = _common(a[:i][::-1], b[:j][::-1]), _common(a[i:], b[j:])
        if back + ahead >= min_words:
            end = i + ahead
            yield i - back, end, j - back


def _extended(matches: DataFrame, texts: DataFrame, head: int, min_words: int) -> DataFrame:
    """Equal passages of ``min_words`` words or more around matches of ``head`` words."""
    shared = matches.groupBy("doc_key", "other_key").agg(F.collect_set("head").alias("shared"))
    other = texts.select(F.col("doc_key").alias("other_key"), F.col("text").alias("other_text"))
    pairs = shared.join(texts.select("doc_key", "text"), "doc_key").join(other, "other_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                x, y = words_of(part.column("text")), words_of(part.column("other_text"))
                heads = [runs_of(words, head) for words in (x, y)]
                found: list[tuple[int, int, int, int]] = []
                for row, own in enumerate(part.column("shared")):
                    a, b = slice(x.first[row], x.first[row + 1]), slice(y.first[row], y.first[row + 1])
                    both = heads[0][0][a][heads[0][1][a]], heads[1][0][b][heads[1][1][b]]
                    found += [(row, *span) for span in cover(x.hashes[a], y.hashes[b], both, own.values.to_numpy().view(np.uint64), head, min_words)]
                rows = pa.array([f[0] for f in found], pa.int32())
                spans = [pa.array([f[i] for f in found], pa.int32()) for i in (1, 2, 3)]
                yield pa.RecordBatch.from_arrays([part.column("doc_key").take(rows), part.column("other_key").take(rows), *spans], ["doc_key", "other_key", "start_word", "end_word", "other_start"])

    return pairs.select("doc_key", "other_key", "shared", "text", "other_text").mapInArrow(run, "doc_key long, other_key long, start_word int, end_word int, other_start int").checkpoint()


def _uncovered(texts: DataFrame, spans: DataFrame, min_words: int) -> DataFrame:
    """Runs of ``min_words`` words around the shared heads of ``texts``, without those inside ``spans``."""
    covered = spans.groupBy("doc_key").agg(F.collect_set(F.struct("start_word", "end_word")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                words = words_of(part.column("text"))
                heads, _ = runs_of(words, HEAD)
                at = _starts(words)
                runs, whole = runs_of(words, min_words)
                found = []
                for row, own in enumerate(part.column("spans").to_pylist()):
                    a, b = words.first[row], max(words.first[row], min(words.first[row + 1], len(at)))
                    shared = part.column("heads")[row].values.to_numpy().view(np.uint64)
                    left = whole[a:b] & np.isin(heads[at[a:b]], shared)
                    for span in own or ():
                        left[span["start_word"] : span["end_word"] - min_words + 1] = False
                    found.append(np.unique(runs[a:b][left]))
                rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), part.column("doc_key").take(rows), pa.array(np.concatenate(found).view(np.int64))],
                    ["doc_id", "doc_key", "head"],
                )

    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL("doc_key long, head long")])
    return texts.join(covered, "doc_key", "left").select("doc_id", "doc_key", "text", "heads", "spans").mapInArrow(run, schema)


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs`` (``doc_id, text``) that an earlier document holds, too.

    ``doc_id, doc_key, start_word, end_word, other_doc_id, other_start``: words ``start_word`` up to
    ``end_word`` (exclusive, from 0) of a document equal those of another from ``other_start``
    on, A-Z read as a-z.  The other document comes earlier by id.  In every document but the first
    that holds a passage, the rows cover it, and none lies inside another.  ``min_words`` is at
    least ``MIN_WORDS``.  Null and short texts share nothing; rows that repeat id and text count
    as one document, as do repeats inside a document.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    kept = text_columns(keyed, "heads array<long>", _suffixes, ["doc_id", "doc_key"])
    matches = _matches(kept.select("doc_id", "doc_key", F.explode("heads").alias("head")))
    ends = matches.select("head", F.explode(F.array("doc_key", "other_key")).alias("doc_key")).groupBy("doc_key").agg(F.collect_set("head").alias("heads"))
    texts = keyed.join(ends, "doc_key").groupBy("doc_key").agg(*[F.first(c).alias(c) for c in ("doc_id", "text", "heads")]).checkpoint()
    near = _extended(matches, texts, HEAD, min_words)
    far = _extended(_matches(_uncovered(texts, near, min_words)), texts, min_words, min_words)
    # Spans that start no later and end no earlier stand before a span in this order.
    order = Window.partitionBy("doc_key").orderBy("start_word", F.desc("end_word"), "other_key", "other_start").rowsBetween(Window.unboundedPreceding, -1)
    spans = near.union(far).withColumn("reached", F.max("end_word").over(order)).where("reached IS NULL OR end_word > reached")
    ids = texts.select("doc_key", "doc_id")
    named = spans.join(ids, "doc_key").join(ids.select(F.col("doc_key").alias("other_key"), F.col("doc_id").alias("other_doc_id")), "other_key")
    return named.select("doc_id", "doc_key", "start_word", "end_word", "other_doc_id", "other_start")


def _cut(texts: pa.Array, spans: list) -> list:
    """Texts without the words of their spans."""
    words = words_of(texts)
    out = []
    for row, own in enumerate(spans):
        data = words.data[words.offsets[row] : words.offsets[row + 1]]
        keep = np.ones(len(data), bool)
        for span in own or ():
            keep[words.starts[words.first[row] + span["start_word"]] - words.offsets[row] : words.ends[words.first[row] + span["end_word"] - 1] - words.offsets[row]] = False
        out.append(data[keep].tobytes().decode("utf-8") if own else texts[row].as_py())
    return out


def drop_shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each shared passage left in its first document only.

    A document of which nothing but white space is left goes; others keep all their columns,
    with ``n_chars``, if there, counted anew.
    """
    spans = shared_passages(docs, min_words).groupBy("doc_key").agg(F.collect_set(F.struct("start_word", "end_word")).alias("_spans"))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(spans.withColumnRenamed("doc_key", "_key"), "_key", "left").drop("_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch):
                cut = pa.array(_cut(part.column("text"), part.column("_spans").to_pylist()), pa.string())
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), cut)

    cut = keyed.mapInArrow(run, keyed.schema).where(F.col("_spans").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    counted = {"n_chars": F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.withColumns(counted).select(*docs.columns)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return shared_passages(spark.read.parquet(f"{root}/documents.parquet")).drop("doc_key")
