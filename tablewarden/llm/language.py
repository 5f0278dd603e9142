"""Identify the language of texts by compression.

Text compresses best with a dictionary of its own language.  For each language,
excerpts of labelled documents form raw-content zstandard dictionaries.  A text is
cut into blocks, each block is compressed with a dictionary of each language, and
the smallest total wins.  While the lead is only a few bytes, as with short texts,
further dictionaries add to the totals.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.words import fold, text_columns

#: Dictionaries per language and their size.
ROUNDS, DICTIONARY_BYTES = 8, 1 << 17
#: Length of the excerpts that fill them, so that about ROUNDS * DICTIONARY_BYTES / EXCERPT documents are sampled.
EXCERPT = 512
BLOCK = 8192
LEVEL = 3
#: A lead of so many bytes a round settles the language.
LEAD = 8
#: Texts whose best language leads by less than this share of the second best are rejected.
MARGIN = 0.001
UNKNOWN = "und"

_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def _plain(text: str) -> bytes:
    """Lower-cased letters of a text, with one space between runs of them."""
    return b" ".join(text.lower().encode("utf-8", "ignore").translate(_LETTERS).split())


class LanguageModel(NamedTuple):
    """Dictionary contents by language."""

    contents: dict[str, list[bytes]]


def learn_languages(docs: DataFrame, excerpts: int = ROUNDS * DICTIONARY_BYTES // EXCERPT) -> LanguageModel:
    """Dictionaries from about ``excerpts`` documents of each language of ``docs`` (``doc_id, text, lang``).

    The sample depends on the content alone.  Rows without text or language are not
    used; without any, the model knows no language.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    place = F.xxhash64("doc_id", "lang", F.length("text")) / F.lit(2.0**64) + 0.5
    shares = labelled.groupBy("lang").agg((F.lit(float(excerpts)) / F.count(F.lit(1))).alias("share"))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1) + 1
    sample = labelled.join(shares, "lang").where(place < F.col("share"))
    parts: dict[str, list[bytes]] = {}
    for row in sample.select("lang", F.substring("text", start.cast("int"), F.lit(EXCERPT)).alias("part"), place.alias("place")).orderBy("place", "part").toLocalIterator():
        parts.setdefault(row.lang, []).append(_plain(row.part))
    return LanguageModel({lang: [b" ".join(found[k::ROUNDS])[:DICTIONARY_BYTES] for k in range(ROUNDS)] for lang, found in sorted(parts.items())})


def _compressors(model: LanguageModel) -> list[list[zstandard.ZstdCompressor]]:
    made = []
    for contents in model.contents.values():
        made.append([])
        for content in contents:
            dictionary = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            made[-1].append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False))
    return made


def _identify(text: str | None, names: list[str], compressors: list[list[zstandard.ZstdCompressor]]) -> tuple[str, float]:
    plain = _plain(text or "")
    if not plain or not names or plain.isascii() is False and not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    blocks = [plain[i : i + BLOCK] for i in range(0, len(plain), BLOCK)]
    totals = [0] * len(names)
    for k in range(ROUNDS):
        for i, own in enumerate(compressors):
            totals[i] += sum(len(own[k].compress(block)) for block in blocks)
        best, second = (*sorted(totals)[:2], 2 * totals[0])[:2]
        if second - best > LEAD * (k + 1):
            break
    return names[totals.index(best)], (second - best) / second


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the lead over the second language (0 to 1).

    Whole texts are compressed.  ``lang_pred`` is ``und`` for null texts and texts without
    a letter; ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ready: list = []

    def compute(texts: pa.Array) -> list:
        if not ready:
            ready.append(_compressors(shared.value))
        names = list(shared.value.contents)
        found = [_identify(text, names, ready[0]) for text in texts.to_pylist()]
        return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

    return text_columns(docs, "lang_pred string, score double", compute, keep)


def accepted(margin: float = MARGIN) -> Column:
    """Whether the language of an identified row is known and its lead wide enough."""
    return (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= margin)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the others."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = fold("doc_id", 3) == 1
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", accepted().alias("accepted"))
