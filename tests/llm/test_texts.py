"""Benchmark overlap, packing, quality and likelihood on made-up rows."""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm import likelihood, quality
from cartlens.llm.benchmark_overlap import benchmark_passages
from cartlens.llm.likelihood import score_texts
from cartlens.llm.packing import pack, plan_sequences, read_tokenizer, token_ids
from cartlens.llm.words import Words
from tests.llm.texts import DOCUMENTS, WORDS, documents, prose


def test_benchmark_passages_match_direct_search(spark):
    items = [(1, prose(2, 14)), (2, prose(2, 14).upper() + "!"), (10, "Two, words"), (11, None), (12, "?"), (None, "tick tick tick")]
    found = benchmark_passages(spark.createDataFrame(documents(), DOCUMENTS), spark.createDataFrame(items, "item_id int, text string"))
    split = lambda t: [w.lower() if w.isascii() else w for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    windows = [(str(i or ""), w[k : k + 10]) for i, t in items if (w := split(t)) for k in range(max(1, len(w) - 9))]
    for r in found.collect():
        words, hit, ids = split(r.text), set(), set()
        for i, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    ids.add(i)
        assert r.n_words == len(words)
        assert {j for x in r.hit_words for j in range(x.start, x.end)} == hit
        assert r.item_ids == sorted(ids)
        if r.hit_characters:
            assert split(" ".join(r.text[x.start : x.end] for x in r.hit_characters)) == [words[j] for j in sorted(hit)]


def test_token_ids_equal_the_tokenizer_library():
    texts = [r[1] or "" for r in documents()] + ["It's  we'll\n\n x", " lead", "a  b", "a  b 12 34!?", "don't 's", "日本 語 \t x ", "\x1c y \x85z"]
    end = "<|endoftext|>"
    texts += [end, f"one {end} two", f"one  {end}  two{end}{end} {end}\n", f" {end}é", "<|endof", "text|> a ", "  b", f"{end[:-1]} {end}"]
    encoded = [t.encode() for t in texts]
    ids, begins = token_ids(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]), read_tokenizer())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text, a, b in zip(texts, begins, begins[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_pieces_fill_sequences_without_gaps(spark):
    rows = documents()
    pieces = pack(spark.createDataFrame(rows, DOCUMENTS), read_tokenizer(), size=64).collect()
    places = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == places[p.sequence_id]
        places[p.sequence_id] += p.length
    assert max(places.values()) <= 64
    assert len(places) <= math.ceil(sum(places.values()) / 64) * 1.05 + 1
    by_doc = {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
    assert [(p.start, p.length, p.ids_crc32) for p in by_doc[30]] == [(0, 1, zlib.crc32(b"\x02\0\0\0"))]
    long = sorted(by_doc[40], key=lambda p: p.piece)
    assert [p.length for p in long[1:]] == [64] * (len(long) - 1) and [p.start for p in long[1:]] == [p.start + p.length for p in long[:-1]]
    assert pack(spark.createDataFrame([], DOCUMENTS), read_tokenizer()).collect() == []


@pytest.mark.parametrize("counts, sequences", [({6: 5, 4: 5}, 5), ({5: 3, 3: 3, 2: 3}, 3), ({9: 2}, 2), ({1: 25}, 3), ({7: 1, 2: 1, 1: 1}, 1), ({}, 0)])
def test_plan_uses_each_piece_once(counts, sequences):
    plan = plan_sequences(counts, 10)
    used = Counter()
    for times, lengths in plan:
        assert sum(lengths) <= 10
        for length in lengths:
            used[length] += times
    assert used == counts and sum(times for times, _ in plan) == sequences


def test_quality_separates_held_out_texts(spark):
    good = [(i, prose(i, 60)) for i in range(150)]
    bad = [(i, " ".join(w.upper() + "!!" for w in prose(i, 60).split())) for i in range(150, 300)]
    docs = spark.createDataFrame([*good, *bad, (300, None), (None, "x")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(301, None), (None, 1)], "doc_id bigint, quality int")
    model = quality.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    held_out = [i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i < 150) for i in held_out)
    assert quality.score(docs, quality.train(docs, labels.limit(0))).where("score = 0.5").count() == 302


def test_likelihood_counts_and_order(spark):
    rows = [(i, prose(i, 80)) for i in range(60)] + [(60, None), (61, ""), (62, "Zyx qqqq Zyx"), (62, "Zyx qqqq Zyx")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i in range(40) for w in tokens[i])
    n, kinds = sum(counts.values()), len(counts)
    found = score_texts(docs, F.col("doc_id") < 40).collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in own))
        assert r.score < 0
    per_token = {r.doc_id: r.score / r.n_tokens for r in found}
    assert per_token[62] < min(per_token[i] for i in range(60))


def chained(seed: int, n: int) -> str:
    """Made-up text in which each word is followed by one of two others."""
    pick, at, out = random.Random(seed), seed % len(WORDS), []
    for _ in range(n):
        out.append(WORDS[at])
        at = (at * 7 + pick.choice((3, 10))) % len(WORDS)
    return " ".join(out)


def test_likelihood_knows_word_order(spark):
    shuffled = lambda i: " ".join(random.Random(i).sample(words := chained(i, 100).split(), len(words)))
    rows = [(i, chained(i, 100)) for i in range(200)] + [(1000 + i, shuffled(i)) for i in range(180, 200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 180).collect()}
    assert len(found) == len(rows)
    for i in range(180, 200):
        assert found[i].score > 0.7 * found[i].base_score
        assert found[i].score > 0.8 * found[1000 + i].score
        assert found[i].bits_per_byte == pytest.approx(-found[i].score / math.log10(2) / (len(rows[i][1]) + 2))


def test_likelihood_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert all((r.n_known, r.train_tokens) == (0, 0) and r.score < 0 for r in score_texts(docs, F.lit(None).cast("boolean")).collect())


def test_long_texts_are_cut_without_changing_their_states(monkeypatch):
    data = np.frombuffer(f"{prose(1, 300)} {'x' * 90} {prose(2, 9)}".encode(), np.uint8)
    spelled, (start, end) = likelihood._spelled(Words(data, np.array([0, len(data)])))
    whole = likelihood.Run.of(list(likelihood._cut(spelled, start, end)))
    monkeypatch.setattr(likelihood, "RUN_BYTES", 60)
    pieces = list(likelihood._cut(spelled, start, end))
    cut = likelihood.Run.of(pieces)
    assert len(pieces) > 20
    for name in ("recent", "word", "ends", "words"):
        assert (getattr(whole, name) == getattr(cut, name)).all()


def test_chances_of_both_bits_add_up_to_one():
    pick = np.random.default_rng(1)
    mixer, inputs, gate = likelihood.Mixer.fresh(), pick.normal(0, 3, (500, 6)), pick.integers(0, 19, 500)
    mixer.learn(inputs, gate, pick.integers(1, 9, 500).astype(float))
    assert mixer.chance(inputs, gate) + mixer.chance(-inputs, gate) == pytest.approx(np.ones(500))


def test_counting_states_takes_little_memory_on_long_inputs():
    words = np.random.default_rng(1).integers(0, 50_000, 800_000).astype(str)
    batch = pa.RecordBatch.from_arrays([pa.array([True] * 80), pa.array([" ".join(words[i::80]) for i in range(80)])], ["teaches", "text"])
    tracemalloc.start()
    n = sum(part.column(2).to_numpy().sum() for part in likelihood._counts(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # A state for each letter, space and end, and a word for each space and end.
    assert n == sum(map(len, words)) + 2 * len(words) + 2 * 80
    assert peak < 250 << 20, peak
