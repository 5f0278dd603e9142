"""Toxicity scores from a factorization machine over hashed terms.

A text's features are the distinct terms it holds, hashed into buckets: its words and
their first letters, which inflected forms share.  The model
adds a weight for each term and the product of two short vectors for each pair of
terms, so that it also learns pairs that only offend together.  The pair sum costs
no more than the terms themselves: (sum v)^2 - sum v^2.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.words import beginnings, fold, text_columns, words_of

#: Buckets for terms; a multiple of the terms that a language commonly uses.
BUCKETS = 1 << 20
#: About as many labelled texts are learned from.
SAMPLE = 12_000
#: Terms in a smaller share of these texts, or in fewer texts than LEAST_TEXTS, are not learned.
LEAST_SHARE, LEAST_TEXTS = 0.0025, 5
FACTORS, PASSES, BATCH, RATE, DECAY = 4, 4, 512, 0.3, 1e-5
#: Score from which a text counts as toxic.
TOXIC = 0.3

#: Lengths in bytes of the beginnings that are terms, too.
BEGINNINGS = (4, 5, 6)

#: Words are runs of letters, digits and non-ASCII characters.
_BREAKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def term_buckets(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of each text, one text after the other, and the offsets between texts.

    ``known`` marks the buckets to return, all by default.
    """
    words = words_of(texts, breaks=_BREAKS)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    hashes = np.vstack([words.hashes, beginnings(words, BEGINNINGS)])
    found = (hashes % np.uint64(BUCKETS)).astype(np.int64)
    cells = found + doc * BUCKETS
    cells = np.unique(cells if known is None else cells[known[found]])
    return cells % BUCKETS, np.searchsorted(cells, np.arange(len(texts) + 1) * BUCKETS)


class FactorizationMachine(NamedTuple):
    """Weights of the learned buckets; others weigh nothing."""

    bias: float
    buckets: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text, given as its buckets, is toxic."""
        at = np.searchsorted(self.buckets, found)
        at = np.where((at < len(self.buckets)), at, 0)
        known = self.buckets[at] == found if len(self.buckets) else np.zeros(len(found), bool)
        terms = at[known]
        first = np.concatenate([[0], np.cumsum(known)])[offsets]
        total = self.bias + _sums(self.weights[terms], first)
        for v in self.factors.T:
            total += (_sums(v[terms], first) ** 2 - _sums(v[terms] ** 2, first)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def fit(found: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, seed: int = 1) -> FactorizationMachine:
    """Logistic factorization machine by adaptive gradient descent."""
    names, at, texts = np.unique(found, return_inverse=True, return_counts=True)
    frequent = texts >= max(LEAST_TEXTS, LEAST_SHARE * len(toxic))
    keep, buckets = frequent[at], names[frequent]
    terms = (np.cumsum(frequent) - 1)[at[keep]]
    first = np.concatenate([[0], np.cumsum(keep)])[offsets]
    rng = np.random.default_rng(seed)
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3) if len(toxic) else 0.5
    bias, n = float(np.log(share / (1 - share))), len(buckets)
    both = np.hstack([np.zeros((n, 1)), rng.normal(0, 0.01, (n, FACTORS))])  # weight, then factors
    seen = np.full_like(both, 1e-6)
    for _ in range(PASSES if n else 0):
        order = rng.permutation(len(toxic))
        for rows in np.array_split(order, max(1, len(order) // BATCH)):
            sizes = first[rows + 1] - first[rows]
            doc = np.repeat(np.arange(len(rows)), sizes)
            own = terms[np.repeat(first[rows] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())]
            value = both[own]
            total = np.stack([np.bincount(doc, value[:, k], len(rows)) for k in range(FACTORS + 1)], 1)
            squares = np.bincount(doc, (value[:, 1:] ** 2).sum(1), len(rows))
            logit = bias + total[:, 0] + ((total[:, 1:] ** 2).sum(1) - squares) / 2
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[rows]
            step = np.hstack([np.ones((len(own), 1)), total[doc, 1:] - value[:, 1:]]) * error[doc, None]
            touched, place = np.unique(own, return_inverse=True)
            grad = np.stack([np.bincount(place, step[:, k], len(touched)) for k in range(FACTORS + 1)], 1) / len(rows) + DECAY * both[touched]
            seen[touched] += grad**2
            both[touched] -= RATE * grad / np.sqrt(seen[touched])
            bias -= RATE * error.mean()
    return FactorizationMachine(bias, buckets, both[:, 0].copy(), both[:, 1:].copy())


def learn_toxicity(docs: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """A model from about ``sample`` of the labelled ``docs`` (``doc_id, text, toxic``).

    The sample depends on the ids alone.  Only its hashed terms reach the driver, where
    the model is fitted.
    """
    labelled = docs.where("toxic IS NOT NULL")
    share = sample / max(1, labelled.count())
    chosen = labelled.where(F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 < share)

    def compute(texts: pa.Array) -> list:
        found, offsets = term_buckets(texts)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32()))]

    rows = text_columns(chosen, "terms array<int>", compute, ["doc_id", "toxic"]).orderBy("doc_id", "toxic").toArrow()
    terms = rows.column("terms").combine_chunks()
    terms = terms if isinstance(terms, pa.ListArray) else pa.concat_arrays(terms.chunks) if terms.num_chunks else pa.array([], pa.list_(pa.int32()))
    sizes = terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return fit(terms.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), rows.column("toxic").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) of their whole texts and ``predicted``, 1 from ``TOXIC`` on.

    Null and empty texts get the score of a text without known terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ready: list = []

    def compute(texts: pa.Array) -> list:
        if not ready:
            ready.append(np.isin(np.arange(BUCKETS), shared.value.buckets))
        score = shared.value.score(*term_buckets(texts, ready[0]))
        return [score, (score >= TOXIC).astype(np.int32)]

    return text_columns(docs, "score double, predicted int", compute, keep)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = fold("doc_id", 4) == 2
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = learn_toxicity(docs.join(labels, "doc_id"))
    return score_toxicity(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")
