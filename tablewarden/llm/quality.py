"""Quality rules: reject texts whose make-up differs from every language's own.

For each language, all documents together give two reference distributions: how
characters divide into classes, and how words divide into the language's common
words and the rest.  A document is compared with each reference by Jensen-Shannon
distance.  Natural text lies near its language; shouting, tables, symbol noise and
repeated words lie far from all of them.  Small texts vary by chance, so a minimum
length guards the verdict and the limit allows for the text's length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.words import Words, runs_of, sums, text_columns, words_of

#: Words that make up this share of a language's words are common.
COMMON_SHARE = 0.003
#: Distance to the nearest reference beyond which a text is rejected, and what chance adds to its square for a text of n words: SPREAD / n.
LIMIT, SPREAD = 0.325, 3.2
#: Shorter texts fail.
MIN_WORDS = 20
#: Words of the windows that show repetition, and the share of repeated words (in percent) that fails a text.
WINDOW, MAX_REPEATED = 8, 30

CLASSES = ("lower", "upper", "digit", "space", "stop", "symbol", "other")
_CLASS = np.full(256, 5, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 6
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[list(b".,;:'\"?-()")] = 4
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


class References(NamedTuple):
    """Reference distributions: a row for each language."""

    classes: np.ndarray
    words: np.ndarray  # shares of the common words of all languages, then of the rest
    hashes: np.ndarray  # fingerprints of the common words, sorted


def _class_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Characters of each class by text; only a character's first byte counts."""
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    first = (data & 0xC0) != 0x80
    cells = (doc * len(CLASSES) + _CLASS[data])[first]
    return np.bincount(cells, minlength=(len(offsets) - 1) * len(CLASSES)).reshape(-1, len(CLASSES))


def learn_references(docs: DataFrame, share: float = COMMON_SHARE) -> References:
    """References from all of ``docs`` (``text, lang``); rows without a language are left out.

    At most ``1 / share`` words a language reach the driver.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")

    def classes(texts: pa.Array) -> list:
        words = words_of(texts)
        return [pa.array(x) for x in _class_counts(words.data, words.offsets).T]

    counted = text_columns(known, ", ".join(f"{c} long" for c in CLASSES), classes, ["lang"])
    by_class = {r[0]: np.array(r[1:], float) for r in counted.groupBy("lang").agg(*[F.sum(c) for c in CLASSES]).collect()}
    words = known.select("lang", F.explode(F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x20\x09-\x0D]+")).alias("word"))
    counts = words.where("word != ''").groupBy("lang", "word").count().persist()
    total = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    common = counts.join(total, "lang").where(F.col("count") >= F.col("total") * share).select("lang", "word", (F.col("count") / F.col("total")).alias("share")).collect()
    counts.unpersist()
    langs, names = sorted(by_class), sorted({r.word for r in common})
    table = np.zeros((len(langs), len(names) + 1))
    for r in common:
        table[langs.index(r.lang), names.index(r.word)] = r.share
    table[:, -1] = 1 - table[:, :-1].sum(1)
    hashes = words_of(pa.array(names, pa.string())).hashes
    order = np.argsort(hashes)
    shares = np.array([by_class[x] / max(1, by_class[x].sum()) for x in langs]).reshape(-1, len(CLASSES))
    return References(shares, table[:, [*order, -1]], hashes[order])


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``p`` to each row of ``q``."""
    out = np.empty((len(p), len(q)))
    for i, ref in enumerate(q):
        middle = (p + ref) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            left, right = np.where(p > 0, p * np.log2(p / middle), 0), np.where(ref > 0, ref * np.log2(ref / middle), 0)
        out[:, i] = np.sqrt(np.clip((left.sum(1) + right.sum(1)) / 2, 0, 1))
    return out


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def divergence(words: Words, references: References) -> np.ndarray:
    """Distance of each text to the nearest language: the larger of its two distances."""
    n, size = len(words.first) - 1, len(references.hashes)
    if not len(references.classes):
        return np.zeros(n)
    doc = np.repeat(np.arange(n), np.diff(words.first))
    at = np.minimum(np.searchsorted(references.hashes, words.hashes), max(size - 1, 0))
    known = references.hashes[at] == words.hashes if size else np.zeros(len(doc), bool)
    cells = doc * (size + 1) + np.where(known, at, size)
    common = np.bincount(cells, minlength=n * (size + 1)).reshape(n, size + 1)
    return np.maximum(_distance(_shares(_class_counts(words.data, words.offsets)), references.classes), _distance(_shares(common), references.words)).min(1)


def _repeats(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its text holds its hash more than once, and whether this is a later one."""
    order = np.lexsort((hashes, doc)) if len(doc) else np.zeros(0, np.int64)
    d, h = doc[order], hashes[order]
    same = np.zeros(len(d) + 1, bool)
    same[1:-1] = (d[1:] == d[:-1]) & (h[1:] == h[:-1])
    twice, later = np.zeros(len(d), bool), np.zeros(len(d), bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


def line_repeats(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    breaks = np.zeros(256, bool)
    breaks[10] = True
    filled = words_of(pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]), lower=False, breaks=breaks)
    inked = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_CLASS[data] != 3, out=inked[1:])
    held = inked[filled.ends] > inked[filled.starts]
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(filled.first))[held]
    return np.bincount(doc[_repeats(doc, filled.hashes[held])[1]], minlength=len(offsets) - 1)


def measures(texts: pa.Array) -> tuple[Words, dict[str, np.ndarray]]:
    """Counts of each text that the rules need."""
    words = words_of(texts, lower=False)
    n = len(words.first) - 1
    doc = np.repeat(np.arange(n), np.diff(words.first))
    runs, whole = runs_of(words, WINDOW)
    start = np.flatnonzero(whole)
    start = start[_repeats(doc[start], runs[start])[0]]
    cover = np.zeros(len(doc) + 1, np.int64)
    cover[start] += 1
    cover[start + WINDOW] -= 1
    inked = ((words.data & 0xC0) != 0x80) & (_CLASS[words.data] != 3)
    return words, {
        "n_words": np.diff(words.first),
        "word_chars": sums(inked, words.offsets),
        "n_symbols": sums(_SYMBOL[words.data], words.offsets),
        "n_dup_lines": line_repeats(words.data, words.offsets),
        "n_repeat_words": sums(np.cumsum(cover)[:-1] > 0, words.first),
    }


def judge_quality(docs: DataFrame, references: References, keep: list[str] | None = None, limit: float = LIMIT, spread: float = SPREAD) -> DataFrame:
    """``docs`` with the counts of ``measures``, ``divergence``, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail for their length.  ``kept`` texts pass the
    base rules and lie near the references of a language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)

    def compute(texts: pa.Array) -> list:
        _, found = measures(texts)
        far = divergence(words_of(texts), shared.value)
        n = found["n_words"]
        failed = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED * n)
        return [*found.values(), far, failed, ~failed & (far**2 <= limit**2 + spread / np.maximum(n, 1))]

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, divergence double, base_failed boolean, kept boolean"
    return text_columns(docs, schema, compute, keep)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document, against references from all of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge_quality(docs.select("doc_id", "text"), learn_references(docs), ["doc_id"])
