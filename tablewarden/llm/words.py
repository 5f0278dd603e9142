"""Words of whole texts as numpy arrays, read straight from Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  UTF-8 never uses those bytes inside a character, so
working on bytes is exact.  Words and runs of words are compared through 64-bit
polynomial fingerprints that are computed for all positions at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Text handled at once; bounds a task's numpy arrays (a longer text is handled alone).
SLICE_BYTES = 1 << 18

#: Rows of texts that Python gets at once.
BATCH_ROWS = 1000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWERED = _BYTES.copy()
_LOWERED[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of ``values[start:end]`` for each pair."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of several texts: those of text ``i`` are ``first[i]:first[i + 1]``."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text starts in data
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets between them; a null text is empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, lower: bool = True, breaks: np.ndarray = _SPACE) -> Words:
    """The words of each text; ``lower`` compares A-Z as a-z, ``breaks`` marks the bytes between words."""
    data, offsets = text_buffers(texts)
    filled = ~breaks[data]
    begins, stops = filled.copy(), filled.copy()
    begins[1:] &= ~filled[:-1]
    stops[:-1] &= ~filled[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = filled[edges]
    stops[edges - 1] = filled[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    values = (_LOWERED if lower else _BYTES)[data]
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), _ranges(values, starts, ends))


def beginnings(words: Words, sizes: tuple[int, ...]) -> np.ndarray:
    """Fingerprints of each word's first bytes, A-Z as a-z: a row for each of ``sizes``."""
    ends = np.stack([np.minimum(words.starts + n, words.ends) for n in sizes])
    return _ranges(_LOWERED[words.data], np.broadcast_to(words.starts, ends.shape), ends)


def runs_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of the ``n`` words from each word on, and whether the text has that many left."""
    count = len(words.hashes)
    last = np.repeat(words.first[1:], np.diff(words.first))
    at = np.arange(count)
    return _ranges(words.hashes, at, np.minimum(at + n, count)), at + n <= last


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two offsets."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def sliced(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``most`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def small_batches(spark: SparkSession) -> None:
    """Let the session hand at most BATCH_ROWS rows to Python at once.

    By default it hands over 10,000, which can be too many texts for a worker's memory.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def text_columns(docs: DataFrame, schema: str, compute: Callable[[pa.Array], list], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns of ``schema`` that ``compute`` makes from its texts.

    ``keep`` names the columns of ``docs`` to return, all by default.  One that has the
    name of a new column is replaced.  Texts reach ``compute`` in slices, so that a
    task's memory doesn't depend on the number or length of its documents.
    """
    small_batches(docs.sparkSession)
    new = StructType.fromDDL(schema)
    added = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in added and (keep is None or f.name in keep)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "_text"):
                made = compute(part.column("_text"))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, made)], [*(f.name for f in kept), *new.names])
        # The worker stays for other tasks, but needn't keep this one's memory.
        pa.default_memory_pool().release_unused()

    rows = docs.select(*[docs[f.name] for f in kept], docs["text"].alias("_text"))
    return rows.mapInArrow(run, StructType([*kept, *new]))


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document, from its id alone; a row without an id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % folds
