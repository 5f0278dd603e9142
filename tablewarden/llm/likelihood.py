"""Likelihood of texts by prediction by partial matching.

A text is a sequence of words, each with a space after it, and one end.  Each byte is predicted
from up to ORDER bytes before it, which reach over spaces into earlier words, so the order of
words counts.  The trie of contexts is a table for each context length, with the count of each
next byte.  If a context has seen the byte, its share counts; otherwise the model escapes to
the context that is one byte shorter, in which bytes that the longer one has seen are excluded.
An escape is as likely as the number of different bytes that the context has seen (method C).

Neither the trie nor the word counts have to fit into one machine.  Documents are dealt to
chunks of bounded size, and each chunk gets the entries that its own texts need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.llm.words import Words, fold, sliced, small_batches, sums, words_of
from tablewarden.session import ensure_checkpoint_dir, fresh_dir

#: Bytes of context; with the predicted byte they fit into a long.
ORDER = 5
#: Text in a chunk.
CHUNK_BYTES = 48 << 20
#: Slices whose words and grams wait to be counted together.
_WAITING = 16
#: What ends a word and a text.  No word holds these bytes.
_SPACE, _END = 32, 10
_WORD, _GRAM = 0, 1
#: Key of the end among the words.
_END_WORD = 0


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with its context, as a number, and the offsets between texts."""
    texts = np.arange(len(words.first) - 1)
    spaces = np.cumsum(words.ends - words.starts + 1) - 1 + np.repeat(texts, np.diff(words.first))
    offsets = np.concatenate([[0], np.append(-1, np.cumsum(words.ends - words.starts + 1) - 1)[words.first[1:]] + texts + 2])
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    data = words.data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
    whole = np.zeros(offsets[-1], np.int64)
    whole[spaces], whole[offsets[1:] - 1] = _SPACE, _END
    whole[whole == 0] = np.where((data >= 65) & (data <= 90), data + 32, data)
    grams = whole.copy()
    for back in range(1, ORDER + 1):
        grams[back:] |= whole[:-back] << (8 * back)
    # Nothing stands before a text's first byte.
    for place in range(ORDER):
        at = offsets[:-1] + place
        grams[at[at < offsets[1:]]] &= (1 << 8 * (place + 1)) - 1
    return grams, offsets


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    names, place = np.unique(np.concatenate(keys), return_inverse=True)
    return names, np.bincount(place, np.concatenate(counts), len(names))


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and grams of each chunk with their counts in training documents; chunks come one after the other."""
    found: dict[tuple[int, int], tuple[list, list]] = {}
    for batch in batches:
        for chunk in np.unique(batch.column("chunk").to_numpy()).tolist():
            if found and (chunk, _WORD) not in found:
                yield from _entries(found)
                found.clear()
            own = batch.filter(pa.array(batch.column("chunk").to_numpy() == chunk))
            for part in sliced(own):
                words = words_of(part.column("text"))
                learned = part.column("learned").to_numpy(zero_copy_only=False)
                grams, offsets = _grams(words)
                known = np.repeat(learned, np.diff(offsets))
                learned_grams, gram_counts = np.unique(grams[known], return_counts=True)
                other_grams = np.unique(grams[~known])
                for kind, keys, n in (
                    (_WORD, [words.hashes.view(np.int64), [_END_WORD]], [np.repeat(learned, np.diff(words.first)), [learned.sum()]]),
                    (_GRAM, [learned_grams, other_grams], [gram_counts, np.zeros(len(other_grams))]),
                ):
                    held = found.setdefault((chunk, kind), ([], []))
                    held[0].extend(map(np.asarray, keys))
                    held[1].extend(map(np.asarray, n))
                    if len(held[0]) > 2 * _WAITING:
                        merged = _merged(*held)
                        held[0][:], held[1][:] = [merged[0]], [merged[1]]
    yield from _entries(found)
    found.clear()
    pa.default_memory_pool().release_unused()


def _entries(found: dict[tuple[int, int], tuple[list, list]]) -> Iterator[pa.RecordBatch]:
    for (chunk, kind), held in found.items():
        keys, counts = _merged(*held)
        for a in range(0, len(keys), 100_000):
            part = keys[a : a + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), chunk, np.int32)), pa.array(np.full(len(part), kind, np.int32)), pa.array(part.astype(np.int64)), pa.array(counts[a : a + 100_000].astype(np.int64))], ["chunk", "kind", "key", "n"])


def byte_probabilities(grams: DataFrame) -> DataFrame:
    """``key, value``: log10 probability of each gram's last byte after the bytes before it.

    ``grams`` has ``key, n``, with n = 0 for grams that only texts to be scored hold.
    """
    below = None
    for order in range(ORDER + 1):
        level = grams.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1)).alias("key")).agg(F.sum("n").alias("n"))
        if below is None:
            level = level.withColumn("p", F.lit(1 / 256))
        else:
            level = level.withColumn("short", F.col("key").bitwiseAND(F.lit((1 << 8 * order) - 1))).join(below, "short").drop("short")
        context = Window.partitionBy(F.shiftright("key", 8))
        seen = F.col("n") > 0
        level = (
            level.withColumn("total", F.sum("n").over(context))
            .withColumn("kinds", F.sum(seen.cast("long")).over(context))
            .withColumn("excluded", F.sum(F.when(seen, F.col("p")).otherwise(0.0)).over(context))
            .withColumn(
                "p",
                F.when(seen, F.col("n") / (F.col("total") + F.col("kinds")))
                .when(F.col("total") == 0, F.col("p"))
                .otherwise(F.col("kinds") / F.greatest(F.col("total") + F.col("kinds"), F.lit(1)) * F.col("p") / F.greatest(1 - F.col("excluded"), F.lit(1e-9))),
            )
        )
        below = level.select(F.col("key").alias("short"), "p")
    return level.select("key", F.log10("p").alias("value"))


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    # In order, neighbours are found close together in memory.
    order = np.argsort(wanted)
    found = np.empty(len(wanted), values.dtype)
    found[order] = values[np.searchsorted(keys, wanted[order])]
    return found


def _score(docs: pa.Table, entries: pa.Table) -> pa.Table:
    """Score the documents of a chunk with the entries for its words and grams."""
    kind, key, value = (entries[c].to_numpy() for c in ("kind", "key", "value"))
    tables = []
    for k in (_WORD, _GRAM):
        own = np.flatnonzero(kind == k)
        own = own[np.argsort(key[own])]
        tables += [key[own], value[own]]
    word_keys, word_counts, gram_keys, gram_values = tables
    out = []
    for batch in docs.to_batches():
        for part in sliced(batch):
            words = words_of(part.column("text"))
            counts = _lookup(word_keys, word_counts, words.hashes.view(np.int64))
            grams, offsets = _grams(words)
            ends = float(_lookup(word_keys, word_counts, np.array([_END_WORD]))[0])
            out.append(pa.table({
                "doc_id": part.column("doc_id"),
                "learned": part.column("learned"),
                "n_tokens": np.diff(words.first) + 1,
                "n_known": sums(counts > 0, words.first) + (ends > 0),
                "log_counts": sums(np.log10(counts + 1), words.first) + np.log10(ends + 1),
                "score": sums(_lookup(gram_keys, gram_values, grams), offsets),
            }))
    return pa.concat_tables(out)


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Score whole texts of ``docs`` (``doc_id, text``), learning from the rows where ``learned`` holds.

    ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are a text's
    words, A-Z as a-z, and its end.  ``base_score`` is the log10 probability of independent tokens with
    one added to each count, ``score`` that of the byte model.  Null and empty texts have
    only an end.  Without rows to learn from, all bytes are equally likely.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    small_batches(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(spark.sparkContext.defaultParallelism, -(-size // CHUNK_BYTES))
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int").alias("chunk"))
    # A partition for each chunk: hashed chunks can share one, whose task then holds several.
    dealt = dealt.repartitionById(chunks, "chunk")
    # A written table keeps the sorted keys in a fraction of a checkpoint's room.
    path = fresh_dir(spark, "grams")
    dealt.mapInArrow(_gather, "chunk int, kind int, key long, n long").write.parquet(path)
    held = spark.read.parquet(path)
    totals = held.groupBy("kind", "key").agg(F.sum("n").alias("n")).checkpoint()
    words = totals.where(f"kind = {_WORD}")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = words.select("kind", "key", F.col("n").cast("double").alias("value")).union(byte_probabilities(totals.where(f"kind = {_GRAM}")).select(F.lit(_GRAM).alias("kind"), "key", "value"))
    entries = held.select("chunk", "kind", "key").join(values, ["kind", "key"]).repartitionById(chunks, "chunk")
    scored = dealt.groupBy("chunk").cogroup(entries.groupBy("chunk")).applyInArrow(_score, "doc_id long, learned boolean, n_tokens long, n_known long, log_counts double, score double")
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))
    return scored.select("doc_id", "learned", "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document, learned from six sevenths of them; ``held_out`` marks the others."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = score_texts(docs, fold("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
