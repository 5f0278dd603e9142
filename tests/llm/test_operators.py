"""Every operator on odd rows, empty tables and clashing columns; all texts are made up for the tests."""

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tablewarden.llm import language, likelihood, mixing, near_duplicates, neighbours, pieces, quality, suffixes, token_files, toxicity, words

WORDS = "[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size int, kept int, node string, key int"
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def _text(start, n):
    return " ".join(f"w{start + i}" for i in range(n))


@pytest.fixture(scope="module")
def texts():
    base = _text(0, 120)
    return {
        1: base, 2: base.upper(), 3: base.replace("w60", "edited"), 4: None, 5: "", 6: " \n\t ", 7: "one two",
        8: "One  Two", 9: _text(1000, 60) + " " + _text(2000, 80), 10: _text(3000, 70) + " " + _text(2000, 80), 11: _text(5000, 30_000),
        12: "ÄÖ ▁ 日本語 \x1c😀 don't!!", 13: "the the the the",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, ["b", None, "a"][i % 3], None, "x", 1, 1, "n", 2) for i, t in texts.items()]
    rows += [(None, "no id here", None, None, None, None, None, None, None, None), rows[0]]
    return spark.createDataFrame(rows, SCHEMA)


def _tokens(text):
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _operators(docs):
    yield "language", language.identify_languages(docs, language.learn_languages(docs))
    yield "likelihood", likelihood.score_texts(docs, docs["doc_id"] > 3)
    yield "mixing", mixing.mix_order(docs).where("copy = 0")
    yield "near duplicates", near_duplicates.near_duplicate_groups(docs)
    yield "quality", quality.judge_quality(docs, quality.learn_references(docs))
    labelled = docs.selectExpr("*", "CAST(doc_id % 2 AS int) AS toxic")
    yield "toxicity", toxicity.score_toxicity(docs, toxicity.learn_toxicity(labelled))


def test_odd_rows_keep_their_place(docs):
    n = docs.count()
    for name, result in _operators(docs):
        assert len(result.collect()) == n, name


def test_empty_tables_give_empty_results(docs):
    for name, result in _operators(docs.limit(0)):
        assert result.collect() == [], name
    assert suffixes.shared_passages(docs.limit(0)).collect() == []


@needs_tokenizers
def test_pipeline_stages_accept_odd_rows_and_empty_tables(spark, docs):
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, table, "")
            assert name == "encode" or result.columns == docs.columns, name
            result.collect()


def test_word_runs_equal_those_of_single_texts(texts):
    every = words.words_of(pa.array(list(texts.values())))
    for i, text in enumerate(texts.values()):
        own = every.hashes[every.first[i] : every.first[i + 1]]
        alone = [words.words_of(pa.array([w])).hashes[0] for w in _tokens(text)[:300]]
        assert len(own) == len(_tokens(text)) and own[:300].tolist() == alone


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := _tokens(t)) else set() for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect() if r.doc_id}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert sorted(r.doc_id or 0 for r in near_duplicates.drop_near_duplicates(docs).collect()) == sorted([0, *(i for i in sets if group[i] == i)])


def test_shared_passages_have_exact_bounds(docs):
    found = {(r.doc_id, r.start_word, r.end_word, r.other_doc_id, r.other_start) for r in suffixes.shared_passages(docs).collect()}
    assert (10, 70, 150, 9, 60) in found and (2, 0, 120, 1, 0) in found
    assert {r[0] for r in found} == {2, 3, 10}
    left = {r.doc_id: r.text for r in suffixes.drop_shared_passages(docs).collect()}
    assert left[10].split() == _text(3000, 70).split() and left[9].endswith(_text(2000, 80)) and 2 not in left and left[4] is None


def test_shared_passages_cover_all_that_earlier_documents_hold(spark):
    # Made-up texts: 2 and 6 share only part of a passage with 1 and 5, which 3 and 7 share whole with others.
    passage = _text(0, 60)
    middle = " ".join(passage.split()[10:45])
    rows = {
        1: f"{_text(100, 40)} {passage}", 2: f"{_text(200, 40)} {middle} {_text(300, 40)}", 3: f"{_text(400, 40)} {passage} {_text(500, 9)}",
        4: "x " * 70 + _text(600, 30) + " x" * 55, 5: "x " * 30 + _text(700, 30), 6: _text(800, 30) + " x" * 300, 7: "y " + "x " * 64,
        8: f"{passage} {_text(900, 5)} {middle}", 9: f"{middle} {_text(950, 5)} {passage}",
    }
    held, expected = set(), set()
    for i, text in rows.items():
        own = _tokens(text)
        runs = [tuple(own[k : k + 50]) for k in range(len(own) - 49)]
        expected |= {(i, k + j) for k, r in enumerate(runs) if r in held for j in range(50)}
        held |= set(runs)
    found = suffixes.shared_passages(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    assert {(r.doc_id, k) for r in found for k in range(r.start_word, r.end_word)} == expected
    assert {3, 6, 7, 8, 9} == {i for i, _ in expected}
    for r in found:
        size = r.end_word - r.start_word
        assert r.other_doc_id < r.doc_id
        assert _tokens(rows[r.doc_id])[r.start_word : r.end_word] == _tokens(rows[r.other_doc_id])[r.other_start : r.other_start + size]


def test_repeated_words_make_few_passages(spark):
    # Made-up texts of one word or a short phrase, over and over.
    rows = [(1, "x " * 30_000), (2, "x " * 80_000), (3, "a b c " * 20_000), (4, "b c a " * 20_000), (5, "x " * 49)]
    found = suffixes.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_doc_id) for r in found} == {(2, 1), (4, 3)} and len(found) <= 6
    covered = {i: {k for r in found if r.doc_id == i for k in range(r.start_word, r.end_word)} for i in (2, 4)}
    assert (len(covered[2]), len(covered[4])) == (80_000, 60_000)


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 9)), ["big", "mid", "tiny"][0 if i % 20 else 1 + i % 40 // 20]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = mixing.mix_order(docs).collect()
    taken, target, size = {}, {}, {}
    for r in order:
        taken[r.source] = taken.get(r.source, 0) + r.taken * r["size"]
        target[r.source], size[r.source] = r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= 9 for s in taken)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(target[s] <= 2 * size[s] for s in size) and target["mid"] == 2 * size["mid"]
    again = mixing.mix_order(docs.repartition(7)).collect()
    assert {(r.doc_id, r.copy, r.taken) for r in order} == {(r.doc_id, r.copy, r.taken) for r in again}


def test_mix_equals_a_plain_queue(spark):
    # Made-up texts; one source fills up, one has no name, and some rows have no text.
    names = ["a"] * 30 + ["b", "c", "c", "d"] + [None] * 6
    rows = [(i, None if i % 17 == 0 else "w " * (1 + i * i % 23), names[i % len(names)]) for i in range(900)]
    order = mixing.mix_order(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    size = {i: len((text or "").split()) for i, text, _ in rows}
    sources = ["a", "b", "c", "d", None]
    whole = {s: sum(size[i] for i, _, source in rows if source == s) for s in sources}
    weight = dict(zip(sources, (3, 1, 2, 3, 1)))
    budget, target, open_sources = 1.5 * sum(whole.values()), {}, set(sources)
    while open_sources:
        level = (budget - sum(target.values())) / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if 2 * whole[s] <= weight[s] * level}
        target |= {s: 2 * whole[s] if full else weight[s] * level for s in full or open_sources}
        open_sources -= full or open_sources
    keys = {r.doc_id: r.key for r in order}
    queue = []
    for lane, s in enumerate(sources):
        served = 0
        for copy in range(2):
            for i in sorted((i for i, _, source in rows if source == s), key=keys.get):
                served += size[i]
                queue.append((served / weight[s], lane, copy, keys[i], i))
    total, taken = 0, set()
    for _, _, copy, _, i in sorted(queue):
        total += size[i]
        if total <= budget:
            taken.add((i, copy))
    assert {(r.doc_id, r.copy) for r in order if r.taken} == taken and len(order) == 2 * len(rows)
    assert {r.source: r.target for r in order} == pytest.approx(target)


def test_languages_of_unseen_documents_are_told(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    truth = spark.read.parquet(f"{root}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    found = language.document_languages(spark, root).where("held_out AND lang_pred != 'und'").join(truth, "doc_id").collect()
    right = sum(r.lang == r.lang_pred for r in found)
    assert len(found) > 100 and right >= 0.95 * len(found), (right, len(found))


def test_small_world_links_match_exact_search(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(300, 16))
    vectors = np.repeat(centres, 5, axis=0) + rng.normal(scale=0.12, size=(1500, 16))
    vectors[1] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    links[0, 1] = links[1, 0] = True
    got = {r.vec_id: r for r in neighbours.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert all(got[i].n_links == 0 and got[i].kept for i in range(5000, 5005))
    found = sum(got[i].n_links for i in range(1500))
    assert 0.99 * (links.sum() - 1500) <= found <= links.sum() - 1500
    assert all(got[i].n_links <= links[i].sum() - 1 and got[i].component_id <= i for i in range(1500))


@needs_tokenizers
def test_token_files_hold_the_ids_of_whole_texts(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/{token_files.VOCABULARY}"
    tokenizer = Tokenizer.from_file(path)
    token_files.write_ids(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), f"{scratch}/ids", path)
    start = 0
    for r in token_files.read_ids(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        assert (r.start, zlib.crc32(r.ids)) == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)


@needs_tokenizers
def test_pieces_decode_to_the_text(docs, texts):
    model = pieces.default_model()
    coded = pieces.encode_pieces(docs, model, ["doc_id"])
    assert coded.where("NOT restored").count() == 0
    assert all(r.text == (texts[r.doc_id] or "") for r in pieces.decode_pieces(coded, model).collect() if r.doc_id)


def test_best_segmentation_has_the_greatest_sum():
    names = [b"a", b"b", b"ab", b"ba", b"aba", b"bab"]
    scores = np.array([-3.0, -3.1, -4.0, -3.9, -7.2, -5.0, *[-50.0] * 256])
    vocabulary = pieces.Vocabulary(*pieces.double_array({n: i for i, n in enumerate(names)}), scores, np.arange(6, 262), None, None)

    def best(text):
        return max((scores[i] + best(text[len(n) :]) for i, n in enumerate(names) if text.startswith(n)), default=0.0) if text else 0.0

    parts = [b"abab", b"babab", b"a", b"bbaabab"]
    for part, ids in zip(parts, pieces.segment(parts, vocabulary)):
        ids = np.frombuffer(ids, "<i4")
        assert b"".join(names[i] for i in ids) == part and abs(scores[ids].sum() - best(part)) < 1e-9


def test_base_scores_and_byte_probabilities(spark, docs, texts):
    scored = {r.doc_id: r for r in likelihood.score_texts(docs, docs["doc_id"] != 7).collect()}
    assert scored[4].n_tokens == scored[5].n_tokens == 1 and scored[8].n_known == 3
    assert all(r.score < 0 and r.base_score < 0 for r in scored.values())
    grams = spark.createDataFrame([(c, 5 if c < 3 else 0) for c in range(256)], "key long, n long")
    assert abs(sum(10**r.value for r in likelihood.byte_probabilities(grams).collect()) - 1) < 1e-9


def test_order_of_words_counts(spark):
    # Made-up sentences; the last two texts hold the same words.
    learned = [(i, "the cat sat on the mat and the dog lay by the door") for i in range(20)]
    rows = [*learned, (100, "the dog lay by the door and the cat sat on the mat"), (101, "mat by the the on dog and door lay the cat sat the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = {r.doc_id: r for r in likelihood.score_texts(docs, docs["doc_id"] < 100).collect()}
    assert abs(scored[100].base_score - scored[101].base_score) < 1e-9
    assert scored[100].score > scored[101].score + 5


def test_grams_reach_over_words_but_not_texts():
    grams, offsets = likelihood._grams(words.words_of(pa.array(["Ab  c", None, "", " d\n", "é"])))
    texts = [b"ab c \n", b"\n", b"\n", b"d \n", "é \n".encode()]
    assert np.diff(offsets).tolist() == [len(t) for t in texts]
    assert grams.tolist() == [int.from_bytes(t[max(0, i - likelihood.ORDER) : i + 1], "big") for t in texts for i in range(len(t))]


def test_interacting_terms_are_learned_together():
    # Made-up terms: 1 and 2 are harmless alone and toxic together.
    rng = np.random.default_rng(0)
    rows = [sorted({*rng.integers(10, 40, 3).tolist(), *([1] if k & 1 else []), *([2] if k & 2 else [])}) for k in range(4000)]
    offsets = np.cumsum([0, *map(len, rows)])
    toxic = np.array([float(k & 3 == 3) for k in range(4000)])
    model = toxicity.fit(np.concatenate(rows), offsets, toxic)
    assert ((model.score(np.concatenate(rows), offsets) >= 0.5) == (toxic > 0)).mean() > 0.97


def test_quality_counts():
    line = "a b c d e f g h #|"
    _, found = quality.measures(pa.array([f"{line}\n{line}\n\n \n{line}x", None, "é é"]))
    assert {k: v.tolist() for k, v in found.items()} == {
        "n_words": [27, 0, 2], "word_chars": [31, 0, 2], "n_symbols": [6, 0, 0], "n_dup_lines": [1, 0, 0], "n_repeat_words": [26, 0, 0],
    }


@needs_tokenizers
def test_special_marks_keep_their_case(texts):
    from tokenizers import Tokenizer

    with open(f"{TOKENIZERS}/{token_files.VOCABULARY}", encoding="utf-8") as file:
        content = file.read()
    encode, tokenizer = token_files.word_encoder(content, "marks"), Tokenizer.from_str(content)
    for text in [*(t or "" for t in texts.values()), "<|ENDOFTEXT|> A", "B <|endoftext|>, c<|EndOfText|>D", "ǅ İ ß I'M éa"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@needs_tokenizers
def test_marks_and_latin_letters_keep_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    with open(f"{TOKENIZERS}/{token_files.VOCABULARY}", encoding="utf-8") as file:
        content = file.read()
    encode, tokenizer = token_files.word_encoder(content, "letters"), Tokenizer.from_str(content)
    assert token_files.word_encoder(content, "letters") is encode
    # Made-up words: letters inside and outside Latin, composed or not, before all kinds of marks.
    stems = ["straße", "él", "e\u0301l", "ŉa", "ǆ", "ΣΑΣ", "İz", "漢字", "한글", "a1", "i'm", "don't", "ªº", "x" * 300, ""]
    marks = ["", ".", ",", "%%%", ".***", "'", "'s", "!?", "\u0338", "…", "|>", "<|endoftext|>"]
    for text in [" ".join(s + m for s in stems for m in marks), *(s + m for s in stems for m in marks)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_long_parts_are_segmented_like_short_ones(monkeypatch):
    names = [b"a", b"b", b"ab", b"ba", b"aba", b"bab"]
    scores = np.array([-3.0, -3.1, -4.0, -3.9, -7.2, -5.0, *[-50.0] * 256])
    vocabulary = pieces.Vocabulary(*pieces.double_array({n: i for i, n in enumerate(names)}), scores, np.arange(6, 262), None, None)
    rng = np.random.default_rng(6)
    parts = ["".join(rng.choice(["a", "b", "c"], n, p=[0.49, 0.49, 0.02])).encode() for n in (1, 700, 3, 90, 2000, 5)]
    whole = pieces.segment(parts, vocabulary)
    monkeypatch.setattr(pieces, "BLOCK_BYTES", 64)
    assert pieces.segment(parts, vocabulary) == whole


def test_small_world_links_across_shards_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 4096)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(8)
    vectors = [v for size in (8, 5) for v in np.repeat(rng.normal(size=(40, size)), 4, axis=0) + rng.normal(scale=0.02, size=(160, size))]
    rows = [(i, v.tolist(), "clash", i) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "again", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string, size int")
    got = neighbours.similar_vectors(table).collect()
    assert len(got) == len(rows)
    assert {(r.vec_id, r.component_id) for r in got} == {(i, i - i % 4) for i in range(320)}
    assert {r.n_links for r in got if r.vec_id // 4 != 1} == {3} and neighbours.similar_vectors(table.limit(0)).collect() == []
