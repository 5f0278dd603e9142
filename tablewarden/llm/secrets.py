"""Find secrets in texts: passwords, access keys, hashes and signed tokens.

One pass with an Aho-Corasick automaton finds the keywords that a secret starts with; a
second one, over a text in which all hexadecimal digits look alike, finds long runs of
them.  Regular expressions only run at these places, anchored there, so that a text
without keywords costs no matching.  Tokens that carry a checksum count only if it is right.

Every kind is matched from the left without overlap, and a match that is too short is
dropped, but still hides what it covers.  Spans of different kinds may overlap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.words import text_buffers, text_columns

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
#: The shortest run of hexadecimal digits to report.
HEX_DIGITS = 32


def crc_matches(token: bytes) -> bool:
    """Whether the last six characters are the CRC-32 of those between the prefix and them, in base 62."""
    body, digits, crc = token[4:-6], "", zlib.crc32(token[4:-6])
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = BASE62[digit] + digits
    return bool(body) and digits.encode() == token[-6:]


def key_matches(token: bytes) -> bool:
    """Whether an extended private key in base 58 ends with the checksum of its 78 bytes."""
    number = 0
    for c in token.decode():
        number = number * 58 + BASE58.index(c)
    if number.bit_length() > 82 * 8:
        return False
    raw = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


class Kind(NamedTuple):
    name: str
    keywords: tuple[str, ...]  # in lower case; every match starts with one
    pattern: re.Pattern
    accepts: Callable[[re.Match], bool]


KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE), lambda m: m.end() - m.start(2) >= 8),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: m.end() - m.start() >= 16),
    Kind("hex", (), re.compile(rb"[0-9a-f]+"), lambda m: m.end() - m.start() >= HEX_DIGITS),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: crc_matches(m[0])),
    Kind("npm", ("npm_",), re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: crc_matches(m[0])),
    Kind("wallet", ("xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![A-Za-z0-9])"), lambda m: key_matches(m[0])),
)
#: The kinds that are known by their form alone.
PLAIN_KINDS = ("assign", "access", "hex")
_HEX = next(i for i, k in enumerate(KINDS) if k.name == "hex")
_ALIKE = bytes(b"x"[0] if c in b"0123456789abcdef" else b" "[0] for c in range(256))


@cache
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    words, runs = ahocorasick.Automaton(), ahocorasick.Automaton()
    for i, kind in enumerate(KINDS):
        for keyword in kind.keywords:
            words.add_word(keyword, (i, len(keyword)))
    runs.add_word("x" * HEX_DIGITS, None)
    words.make_automaton()
    runs.make_automaton()
    return words, runs


def scan(text: bytes) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the secrets in a UTF-8 text, in bytes and in order."""
    words, runs = _automata()
    # One character a byte, so that the automata count bytes.
    hits = [(end - size + 1, kind) for end, (kind, size) in words.iter(text.lower().decode("latin-1"))]
    hits += [(end - HEX_DIGITS + 1, _HEX) for end, _ in runs.iter_long(text.translate(_ALIKE).decode("latin-1"))]
    free, found = [0] * len(KINDS), []
    for start, kind in hits:
        if start >= free[kind] and (match := KINDS[kind].pattern.match(text, start)):
            free[kind] = match.end()
            if KINDS[kind].accepts(match):
                found.append((start, kind, match.end()))
    return sorted(found)


def _texts(texts: pa.Array) -> list[bytes]:
    data, offsets = text_buffers(texts)
    return [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]


def find_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (exclusive, in code points) of each secret in ``text``.

    Null and empty texts have none.  Repeated rows each keep theirs, and an empty table gives
    an empty result.  ``keep`` names the columns to return, all by default; one that is
    called ``secrets`` is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def compute(texts: pa.Array) -> list:
        out = []
        for text in _texts(texts):
            found = scan(text)
            if found and not text.isascii():
                # Bytes that continue a character don't count.
                inner = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80)
                found = [(a - int(np.searchsorted(inner, a)), k, b - int(np.searchsorted(inner, b))) for a, k, b in found]
            out.append([(KINDS[k].name, a, b) for a, k, b in found])
        return [pa.array(out, kind)]

    return text_columns(docs, "secrets array<struct<kind string, start long, end long>>", compute, keep)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in brackets; secrets that overlap become one.

    A null text stays null, and all columns keep their names.
    """

    def compute(texts: pa.Array) -> list:
        out = []
        for text in _texts(texts):
            parts, done = [], 0
            for start, kind, end in scan(text):
                if start >= done:
                    parts += [text[done:start], f"[{KINDS[kind].name}]".encode()]
                done = max(done, end)
            out.append(b"".join([*parts, text[done:]]).decode())
        return [pa.array(out, pa.string())]

    masked = F.when(F.col("text").isNotNull(), F.col("_masked")).alias("text")
    return text_columns(docs, "_masked string", compute).select(*[masked if c == "text" else F.col(c) for c in docs.columns])


def listed(secrets: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _is_one_of(*kinds: str) -> Callable[[Column], Column]:
    return lambda secret: secret["kind"].isin(*kinds)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: their numbers by kind, all spans, and a hash of those known by form."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), ["doc_id"])
    counts = [F.size(F.filter("secrets", _is_one_of(k))).cast("long").alias(f"n_{k}") for k in PLAIN_KINDS]
    plain = F.filter("secrets", _is_one_of(*PLAIN_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
