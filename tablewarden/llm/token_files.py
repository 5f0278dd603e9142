"""Token ids of documents in files of compressed byte planes.

Documents are encoded in ascending order of their ids.  A chunk holds whole documents;
their token ids are cut into blocks of a fixed size, each block is transposed into byte
planes (all lowest bytes, then all second bytes, and so on), and each plane is compressed
with zstandard.  The high planes of a small vocabulary shrink to almost nothing.

A folder of such files has two parts, both written by Spark, so that it can lie in any
store and a lost task leaves nothing behind: ``chunks`` with the planes and the length of
each document, and ``index`` with the place of each chunk in the sequence of all ids.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.llm.words import sliced, small_batches
from tablewarden.session import fresh_dir

#: Ids in a block, and from how many on a chunk is closed.
BLOCK_IDS, CHUNK_IDS = 1 << 16, 1 << 18
LEVEL = 3
#: Words whose ids a task remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000
#: Marks that can end a word.
MARKS = string.punctuation.encode()
#: The first character after the Latin letters.
LATIN = 0x250
VOCABULARY, END_ID = "word_bpe_49k.json", 2

_PLANES = "array<struct<n: int, planes: array<binary>>>"
_CHUNK = f"shard int, chunk int, doc_ids array<bigint>, sizes array<int>, n_ids bigint, blocks {_PLANES}"


# A Python worker keeps the encoder and the words it knows for later tasks of the same run.
@lru_cache(maxsize=1)
def word_encoder(vocabulary: str, run: str = "") -> Callable[[str], bytes]:
    """Encode texts with a tokenizer that drops white space and splits words before marks.

    The ids of each distinct word are looked up once in a ``run``.  ``vocabulary`` is the
    content of the tokenizer's file; ids come as little-endian unsigned 32-bit integers.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    # Special marks are matched before letters are lowered.
    special = [t.content.lower().encode("utf-8") for t in tokenizer.get_added_tokens_decoder().values()]
    ends_word = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    ends_word[[i for t, i in tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
    known: dict[bytes, bytes] = {}

    # Small Latin letters need no normalizing, and white space alone separates words of them.
    content = json.loads(vocabulary)
    steps = (content.get("pre_tokenizer") or {}).get("pretokenizers", [])
    content |= {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, *(s for s in steps if s["type"] == "ByteLevel")]}}
    bare = Tokenizer.from_str(json.dumps(content))

    def joined(by: Tokenizer, words: list[bytes]) -> list[bytes] | None:
        """Ids of words of letters, encoded as one text: each has one id that ends a word."""
        ids = np.array(by.encode_batch_fast([b" ".join(words).decode("utf-8")], add_special_tokens=False)[0].ids, "<u4")
        stops = (4 * (np.flatnonzero(ends_word[ids]) + 1)).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *stops], stops)] if len(stops) == len(words) else None

    def alone(words: list[bytes]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast([w.decode("utf-8") for w in words], add_special_tokens=False)]

    letters = ["a" + c + d for c in map(chr, range(97, LATIN)) if c.isalpha() and c == c.lower() for d in ("", "e")]
    letters = [w.encode("utf-8") for w in letters]
    simple = joined(bare, letters) == alone(letters)
    one_case = alone([b"AZ"]) == alone([b"az"])
    # Ids of the marks that can follow a word of letters, None if they change its ids.
    marks: dict[bytes, bytes | None] = {}

    def learn(new: set[bytes]) -> None:
        """Look up the ids of ``new`` words."""
        marked, plain, wide, others = [], set(), set(), []
        for w in new:
            stem = w.rstrip(MARKS)
            text = stem.decode("utf-8")
            if not text.isalpha():
                others.append(w)
                continue
            mark = w[len(stem) :]
            if mark not in marks:
                word, after, both = alone([b"az", mark, b"az" + mark])
                marks[mark] = after if both == word + after else None
            if marks[mark] is None:
                others.append(w)
                continue
            if mark:
                marked.append((w, stem, marks[mark]))
            if stem not in known:
                small = simple and text == text.lower() and (text.isascii() or ord(max(text)) < LATIN)
                (plain if small else wide).add(stem)
        for by, some in ((bare, list(plain)), (tokenizer, list(wide))):
            if some:
                known.update(zip(some, joined(by, some) or alone(some)))
        if others:
            known.update(zip(others, alone(others)))
        known.update([(w, known[stem] + after) for w, stem, after in marked])

    def encode(text: str) -> bytes:
        data = text.encode("utf-8")
        lowered = data.lower()
        words = (lowered if one_case and not any(s in lowered for s in special) else data).split()
        if len(known) > REMEMBERED:
            known.clear()
            marks.clear()
        new = {w for w in words if w not in known}
        if new:
            learn(new)
        return b"".join(map(known.__getitem__, words))

    return encode


def to_planes(ids: np.ndarray) -> list[dict]:
    """Blocks of compressed byte planes."""
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    blocks = [ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
    return [{"n": len(b), "planes": [pack(plane.tobytes()) for plane in b.view(np.uint8).reshape(-1, 4).T]} for b in blocks]


def from_planes(blocks: list[dict]) -> np.ndarray:
    """The ids of ``to_planes``."""
    unpack = zstandard.ZstdDecompressor().decompress
    parts = [np.stack([np.frombuffer(unpack(p), np.uint8) for p in b["planes"]], 1).reshape(-1).view("<u4") for b in blocks]
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")


def write_ids(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write the ids of whole texts of ``docs`` (``doc_id, text``) to the new folder ``path``.

    ``end_id`` follows each document; a null text has nothing else.  Rows without an id come
    first, rows that repeat one stay apart.
    """
    spark = docs.sparkSession
    small_batches(spark)
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    schema = spark.createDataFrame([], _CHUNK).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        encode, shard, chunk = word_encoder(shared.value, path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        ids: list = []
        texts: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            every = np.frombuffer(b"".join(texts), "<u4")
            row = {"shard": shard, "chunk": chunk, "doc_ids": ids, "sizes": [len(t) // 4 for t in texts], "n_ids": len(every), "blocks": to_planes(every)}
            return pa.RecordBatch.from_pylist([row], to_arrow_schema(schema))

        for batch in batches:
            for part in sliced(batch):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids.append(doc_id)
                    texts.append(encode(text or "") + end)
                    held += len(texts[-1]) // 4
                    if held >= CHUNK_IDS:
                        yield close()
                        ids, texts, held, chunk = [], [], 0, chunk + 1
        if ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(f"{path}/chunks")
    sizes = spark.read.schema(schema).parquet(f"{path}/chunks").select("shard", "chunk", "n_ids", F.size("doc_ids").alias("n_docs"))
    # Places come from the totals of shards, then of the chunks in a shard.
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    inside = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n_ids")
    sizes.withColumn("inside", inside).join(shards, "shard").select("shard", "chunk", (F.col("before") + F.col("inside")).alias("start"), "n_ids", "n_docs").write.parquet(f"{path}/index")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` from a folder of ``write_ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    chunks = spark.read.schema(_CHUNK).parquet(f"{path}/chunks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                data = from_planes(row["blocks"]).tobytes()
                n = len(ends)
                columns = [np.full(n, row["shard"], np.int32), np.full(n, row["chunk"], np.int32), pa.array(row["doc_ids"], pa.int64()), starts.astype(np.int64)]
                texts = pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), texts], ["shard", "chunk", "doc_id", "inside", "ids"])

    index = spark.read.parquet(f"{path}/index").select("shard", "chunk", F.col("start").alias("first"))
    return chunks.mapInArrow(run, "shard int, chunk int, doc_id long, inside long, ids binary").join(index, ["shard", "chunk"]).select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "ids")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents, read them back, and return place, number and checksum of each document's.

    The tokenizer's file lies in the folder TOKENIZER_DIR.
    """
    path = fresh_dir(spark, "token-ids")
    write_ids(spark.read.parquet(f"{root}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_ids(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
