"""SentencePiece encoding and decoding by the most likely segmentation.

A text is cut into the vocabulary's pieces so that the sum of their log scores is
greatest (unigram Viterbi).  Pieces are found with a double-array trie: two arrays in
which the child of a state by a byte lies at ``base[state] + byte`` if ``check`` names
the state.  Bytes that no piece covers become byte pieces, and the marker that stands for
a space in pieces turns back into one, so decoding restores every text exactly.

No piece goes on after a space that follows another character, so a text is cut before
its runs of spaces, and each distinct part is segmented once.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.words import text_buffers, text_columns

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
#: Log score of a byte piece: lower than that of any segmentation by pieces.
BYTE_SCORE = -50.0
#: Bytes of parts and pieces that a task remembers; beyond that it starts afresh.
REMEMBERED = 12 << 20
#: Bytes that are segmented at once; a longer part is handled alone.
BLOCK_BYTES = 1 << 16
_PART = re.compile(rb" +[^ ]*|[^ ]+")


class Vocabulary(NamedTuple):
    """A double-array trie of pieces, and the bytes of every piece."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # piece that ends in a state, or -1
    scores: np.ndarray
    bytes_: np.ndarray  # ids of the 256 byte pieces
    texts: np.ndarray  # bytes of all pieces
    starts: np.ndarray  # where each piece starts in texts


def double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base, check, piece`` of a trie; state 0 is the root."""
    tree: dict = {}
    for text, number in pieces.items():
        node = tree
        for byte in text:
            node = node.setdefault(byte, {})
        node[-1] = number
    check: dict[int, int] = {0: 0}
    base: dict[int, int] = {}
    ends: dict[int, int] = {}
    single = wide = 1  # where to look for room for one child, and for several
    waiting = [(0, tree)]
    while waiting:
        state, node = waiting.pop()
        if -1 in node:
            ends[state] = node.pop(-1)
        if not node:
            continue
        codes = sorted(node)
        if len(codes) == 1:
            while single in check or single <= codes[0]:
                single += 1
            at = single - codes[0]
        else:
            at, tries = wide, 0
            while any(at + code in check for code in codes):
                at, tries = at + 1, tries + 1
            wide = at if tries > 64 else wide
        base[state] = at
        check.update((at + code, state) for code in codes)
        waiting += [(at + code, node[code]) for code in codes]
    arrays = []
    for values, empty in ((base, 0), (check, -1), (ends, -1)):
        arrays.append(np.full(max(check) + 257, empty, np.int32))
        arrays[-1][list(values)] = list(values.values())
    return tuple(arrays)


def load_vocabulary(path: str) -> Vocabulary:
    """The pieces of a SentencePiece model with byte pieces.

    Such a model ranks its pieces by the order in which they were merged.  By Zipf's law the
    probability of a piece falls with its rank, which gives the log scores.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    texts, bytes_, pieces = [b""] * n, np.zeros(256, np.int64), {}
    for i in range(n):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            bytes_[int(name[3:5], 16)] = i
            texts[i] = bytes([int(name[3:5], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            texts[i] = name.replace(MARKER, " ").encode("utf-8")
            if re.search(rb"[^ ] ", texts[i]):
                raise ValueError(f"piece {i} goes on after a space")
            pieces[texts[i]] = i
    ranks = np.array([-model.get_score(i) for i in range(n)])
    scores = -np.log(np.maximum(ranks, 0) + 2) - np.log(np.log(n + 2))
    scores[bytes_] = BYTE_SCORE
    return Vocabulary(*double_array(pieces), scores, bytes_, np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]))


def _edges(data: np.ndarray, start: np.ndarray, end: np.ndarray | int, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``left, right, piece`` of all pieces that begin at ``start`` and fit before ``end``."""
    edges = [(start, start + 1, vocabulary.bytes_[data[start]])]
    end = np.broadcast_to(end, start.shape)
    state, length = np.zeros(len(start), np.int64), 0
    while len(start):
        following = vocabulary.base[state] + data[start + length]
        onward = (vocabulary.check[following] == state) & (following > 0)
        start, end, state, length = start[onward], end[onward], following[onward], length + 1
        found = vocabulary.piece[state]
        edges.append((start[found >= 0], start[found >= 0] + length, found[found >= 0]))
        more = start + length < end
        start, end, state = start[more], end[more], state[more]
    return tuple(np.concatenate(x) for x in zip(*edges))


def segment(parts: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Ids of the best pieces of each part, as little-endian 32-bit integers.

    Of equal sums, the one whose last piece is longest wins.  Parts are handled in blocks,
    and long ones alone, so that memory doesn't depend on their number and hardly on their length.
    """
    out: list[bytes] = []
    block: list[bytes] = []
    held = 0
    for part in parts:
        if len(part) > BLOCK_BYTES:
            out += _segment_block(block, vocabulary)
            out.append(_segment_long(part, vocabulary))
            block, held = [], 0
            continue
        block.append(part)
        held += len(part)
        if held > BLOCK_BYTES:
            out += _segment_block(block, vocabulary)
            block, held = [], 0
    return out + _segment_block(block, vocabulary)


def _segment_long(part: bytes, vocabulary: Vocabulary) -> bytes:
    """Segment one part from left to right, a window of bytes at a time."""
    data, size = np.frombuffer(part, np.uint8), len(part)
    total, back, used = array("d", [-np.inf]) * (size + 1), array("q", [0]) * (size + 1), array("i", [0]) * (size + 1)
    total[0] = 0.0
    for a in range(0, size, BLOCK_BYTES):
        left, right, piece = _edges(data, np.arange(a, min(size, a + BLOCK_BYTES)), size, vocabulary)
        order = np.argsort(left, kind="stable")
        left, right, piece = left[order], right[order], piece[order]
        for i, j, p, score in zip(left.tolist(), right.tolist(), piece.tolist(), vocabulary.scores[piece].tolist()):
            if total[i] + score > total[j]:
                total[j], back[j], used[j] = total[i] + score, i, p
    ids, at = array("i"), size
    while at:
        ids.append(used[at])
        at = back[at]
    return np.array(ids, "<i4")[::-1].tobytes()


def _segment_block(parts: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Segment short parts, all at once."""
    if not parts:
        return []
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
    sizes = np.array([len(p) for p in parts])
    stops = np.cumsum(sizes)
    end = np.repeat(stops, sizes)
    place = np.arange(len(data)) - np.repeat(stops - sizes, sizes)
    left, right, piece = _edges(data, np.arange(len(data)), end, vocabulary)
    # Best sums from left to right, for all parts at once.
    step = place[right - 1]
    order = np.argsort((step << 36) | (right << 12) | (4095 - (right - left)))  # lengths of pieces stay far below 4096
    left, right, piece, step = left[order], right[order], piece[order], step[order]
    score = vocabulary.scores[piece]
    total, last = np.zeros(len(data) + 1), np.zeros(len(data) + 1, np.int64)
    bounds = np.searchsorted(step, np.arange(step[-1] + 2 if len(step) else 1))
    for a, b in zip(bounds, bounds[1:]):
        sums = np.where(place[left[a:b]] == 0, 0.0, total[left[a:b]]) + score[a:b]
        heads = np.flatnonzero(np.append(True, right[a + 1 : b] != right[a : b - 1]))
        most = np.maximum.reduceat(sums, heads)
        group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, b - a)))
        winners = np.flatnonzero(sums == most[group])
        winners = winners[np.append(True, group[winners][1:] != group[winners][:-1])]
        last[right[a:b][heads]] = a + winners
        # A part's first position is another part's end, so sums are kept by their last byte.
        total[right[a:b][heads]] = most
    used = np.zeros(len(data) + 1, bool)
    at = stops[sizes > 0]
    while len(at):
        used[at] = True
        at = left[last[at]]
        at = at[place[at] > 0] if len(at) else at
    ends = np.flatnonzero(used)
    ids = piece[last[ends]].astype("<i4").tobytes()
    cuts = (4 * np.searchsorted(ends, stops, "right")).tolist()
    return [ids[a:b] for a, b in zip([0, *cuts], cuts)]


#: Encoder of the job that this Python worker serves; later tasks go on with what it remembers.
_encoders: dict[str, Encoder] = {}


class Encoder:
    """Encodes and decodes texts; remembers the parts that it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known, self.held = vocabulary, {}, 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the offsets between texts.  Each text is read with a space before it."""
        data, offsets = text_buffers(texts)
        data = data.tobytes()
        parts = [_PART.findall(b" " + data[a:b]) if b > a else [] for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
        every = {p for own in parts for p in own}
        new = [p for p in every if p not in self.known]
        if self.held > REMEMBERED:
            self.known.clear()
            self.held, new = 0, list(every)
        if new:
            found = segment(new, self.vocabulary)
            self.known.update(zip(new, found))
            self.held += sum(map(len, new)) + sum(map(len, found))
        coded = [b"".join(map(self.known.__getitem__, own)) for own in parts]
        return np.frombuffer(b"".join(coded), "<i4"), np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])]).astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The texts that ``encode`` was given."""
        v = self.vocabulary
        sizes = v.starts[ids + 1] - v.starts[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = v.texts[np.repeat(v.starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        return [data[a + 1 : b] for a, b in zip(ends[offsets[:-1]].tolist(), ends[offsets[1:]].tolist())]


def encode_pieces(docs: DataFrame, model: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``piece_ids``, ``n_pieces``, ``n_byte_pieces`` and ``restored`` of their whole texts.

    ``restored`` tells that decoding the ids gives the text again.  Null and empty texts have
    no pieces.  ``model`` is the path of a SentencePiece model on the machine that starts the job.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model))
    run = uuid.uuid4().hex

    def compute(texts: pa.Array) -> list:
        if run not in _encoders:
            _encoders.clear()
            _encoders[run] = Encoder(shared.value)
        encoder = _encoders[run]
        ids, offsets = encoder.encode(texts)
        data, ends = text_buffers(texts)
        data = data.tobytes()
        same = [x == data[a:b] for x, a, b in zip(encoder.decode(ids, offsets), ends.tolist(), ends[1:].tolist())]
        raw = np.concatenate([[0], np.cumsum(np.isin(ids, shared.value.bytes_))])[offsets]
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), np.diff(offsets), np.diff(raw), same]

    return text_columns(docs, "piece_ids array<int>, n_pieces long, n_byte_pieces long, restored boolean", compute, keep)


def decode_pieces(encoded: DataFrame, model: str, keep: list[str] | None = None) -> DataFrame:
    """``encoded`` with the ``text`` of its ``piece_ids``; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model))

    @F.pandas_udf("string")
    def decode(ids):
        encoder = Encoder(shared.value)
        return ids.map(lambda x: None if x is None else encoder.decode(np.asarray(x, np.int64), np.array([0, len(x)]))[0].decode("utf-8"))

    return encoded.select(*[c for c in encoded.columns if c != "text" and (keep is None or c in keep)], decode("piece_ids").alias("text"))


def default_model() -> str:
    """The SentencePiece model in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of every document, and whether they decode to its text."""
    return encode_pieces(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), default_model(), ["doc_id"])
