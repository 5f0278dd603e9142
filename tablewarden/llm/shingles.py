"""Sets of word shingles, and their exact comparison.

A document's set holds the fingerprints of all runs of five words; a document with
fewer words has its whole word sequence as the only member, one without words an
empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewarden.llm.words import _ranges, runs_of, sliced, words_of

WORDS = 5
#: Percent of all shingles of two documents that both must hold.
SIMILAR = 75


def shingle_sets(texts: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and the offsets between texts."""
    words = words_of(texts)
    size = np.diff(words.first)
    runs, whole = runs_of(words, n)
    short = (size > 0) & (size < n)
    runs[words.first[:-1][short]] = _ranges(words.hashes, words.first[:-1][short], words.first[1:][short])
    whole[words.first[:-1][short]] = True
    offsets = np.concatenate([[0], np.cumsum(whole)])[words.first]
    runs = runs[whole]
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        runs[a:b].sort()
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    new[offsets[:-1][offsets[:-1] < len(runs)]] = True
    return runs[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def similar_pairs(pairs: DataFrame, percent: int = SIMILAR) -> DataFrame:
    """The pairs ``(a, b)`` whose texts ``text_a`` and ``text_b`` share ``percent`` of their shingles.

    Whole sets are compared.  Empty sets are similar to none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text_a"):
                (x, i), (y, j) = shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b"))
                both = np.array([len(np.intersect1d(x[i[k] : i[k + 1]], y[j[k] : j[k + 1]], assume_unique=True)) for k in range(part.num_rows)], np.int64)
                linked = (both > 0) & (100 * both >= percent * (np.diff(i) + np.diff(j) - both))
                yield part.select(["a", "b"]).filter(pa.array(linked))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")
