"""Scores and verdicts against the same models computed plainly; all texts are made up for the tests."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewarden.llm import likelihood, quality, toxicity

WORDS = "[^\x20\x09-\x0D]+"


def _lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_scores_equal_plain_partial_matching(spark):
    texts = {
        1: "The cat sat on the mat", 2: "the cat  ate the rat", 3: "a bat, a cat; a mat", 4: None, 5: "the the the",
        6: "the bat sat on a rat", 7: "zebra ÄÖ quiz", 8: "", 9: "cat",
    }
    learned = {i for i in texts if i < 6}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")

    order = likelihood.ORDER
    streams = {i: "".join(f"{w} " for w in re.findall(WORDS, _lowered(t))).encode() + b"\n" for i, t in texts.items()}
    seen = defaultdict(Counter)
    for i in learned:
        padded = bytes(order) + streams[i]
        for at in range(order, len(padded)):
            for size in range(order + 1):
                seen[padded[at - size : at]][padded[at]] += 1

    def probability(context, byte):
        def shorter(b):
            return probability(context[1:], b) if context else 1 / 256

        own = seen.get(context)
        if not own:
            return shorter(byte)
        whole = own.total() + len(own)
        if byte in own:
            return own[byte] / whole
        return len(own) / whole * shorter(byte) / (1 - sum(map(shorter, own)))

    tokens = {i: [*re.findall(WORDS, _lowered(t)), None] for i, t in texts.items()}
    counts = Counter(t for i in learned for t in tokens[i])
    rows = likelihood.score_texts(docs, docs["doc_id"] < 6).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        padded = bytes(order) + streams[r.doc_id]
        score = sum(math.log10(probability(padded[at - order : at], padded[at])) for at in range(order, len(padded)))
        base = sum(math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in tokens[r.doc_id])
        assert r.score == pytest.approx(score, abs=1e-6), r.doc_id
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(t in counts for t in tokens[r.doc_id]), counts.total())


def test_verdicts_equal_plain_divergence(spark):
    english = "The quick fox jumps over the lazy dog, and the cat sleeps by the door while rain falls on the old roof of a barn."
    german = "Der Hund läuft über die Straße, und die Katze schläft auf dem Dach, während der Regen auf das alte Haus fällt, Tag und Nacht."
    odd = " ".join(f"#{i}|{i * 7919}%" for i in range(200))
    shout = " ".join(f"WORD{chr(65 + i % 26)}{chr(65 + i // 26)}" for i in range(200))
    rows = [(i, t, lang) for i, (t, lang) in enumerate([(english, "en")] * 5 + [(german, "de")] * 5 + [(odd, None), (shout, None), ("short", "en"), (None, "en"), ("", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    def kind(c):
        groups = {"lower": "[a-z]", "upper": "[A-Z]", "digit": "[0-9]", "space": "[\x20\x09-\x0D]", "stop": "[-.,;:'\"?()]", "symbol": "[\x00-\x7f]"}
        return next((name for name, pattern in groups.items() if re.fullmatch(pattern, c)), "other")

    def distance(p, q):
        p, q = ({k: n / max(1, x.total()) for k, n in x.items()} for x in (p, q))
        total = 0.0
        for k in {*p, *q}:
            middle = (p.get(k, 0) + q.get(k, 0)) / 2
            total += sum(x[k] * math.log2(x[k] / middle) / 2 for x in (p, q) if x.get(k))
        return math.sqrt(max(0.0, total))

    chars, words = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang in rows:
        if lang and text is not None:
            chars[lang].update(map(kind, text))
            words[lang].update(re.findall(WORDS, _lowered(text)))
    # Words that are common in one language keep their own share only there; in others they belong to the rest.
    common = {lang: {w for w, n in own.items() if n >= own.total() * quality.COMMON_SHARE} for lang, own in words.items()}
    every = set().union(*common.values())

    def divided(own, kept):
        return Counter({w: n for w, n in own.items() if w in kept}) + Counter({None: sum(n for w, n in own.items() if w not in kept)})

    got = {r.doc_id: r for r in quality.judge_quality(docs, quality.learn_references(docs)).collect()}
    for i, text, _ in rows:
        own_chars, own_words = Counter(map(kind, text or "")), Counter(re.findall(WORDS, _lowered(text)))
        far = min(max(distance(own_chars, chars[x]), distance(divided(own_words, every), divided(words[x], common[x]))) for x in chars)
        n = own_words.total()
        # The root magnifies rounding near zero, so squares are compared.
        assert got[i].divergence ** 2 == pytest.approx(far**2, abs=1e-12), i
        assert got[i].kept == (not got[i].base_failed and far**2 <= quality.LIMIT**2 + quality.SPREAD / max(n, 1)), i
    assert got[0].kept and got[5].kept and not got[10].kept and not got[11].kept


def test_toxicity_scores_equal_plain_sums_over_pairs(spark):
    rng = np.random.default_rng(3)
    texts = ["red green blue", "Red red GREEN", "unknown terms only", None, "", "blue! green, red? yellow"]
    buckets = np.unique(toxicity.term_buckets(pa.array(["red green blue yellow"]))[0])
    model = toxicity.FactorizationMachine(-0.4, buckets, rng.normal(size=len(buckets)), rng.normal(size=(len(buckets), 3)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    place = {b: i for i, b in enumerate(buckets.tolist())}
    for i, text in enumerate(texts):
        own = sorted({place[b] for b in toxicity.term_buckets(pa.array([text], pa.string()))[0].tolist() if b in place})
        total = model.bias + sum(model.weights[a] for a in own) + sum(float(model.factors[a] @ model.factors[b]) for a, b in combinations(own, 2))
        assert got[i] == pytest.approx(1 / (1 + math.exp(-total)), abs=1e-9), text


def test_each_chunk_of_texts_is_scored_alone_in_its_partition(spark, monkeypatch):
    texts = [(i, f"made up text {i} " * 5) for i in range(300)] + [(None, None), (None, None), (7, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    whole = likelihood.score_texts(docs, docs["doc_id"] % 2 == 0).collect()
    monkeypatch.setattr(likelihood, "CHUNK_BYTES", sum(len(t or "") for _, t in texts) // 20 + 1)
    scored = likelihood.score_texts(docs, docs["doc_id"] % 2 == 0)
    assert len({r.p for r in scored.select(F.spark_partition_id().alias("p")).collect()}) == 20

    def rounded(rows):
        return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)

    assert rounded(scored.collect()) == rounded(whole)
