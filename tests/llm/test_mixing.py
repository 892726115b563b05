"""Source mixing on made-up documents."""

import re
from collections import Counter, defaultdict

import pytest

from cartlens.llm import mixing

SCHEMA = "doc_id bigint, source string, text string, copies string"


def rows():
    """Sources of different sizes, one with a very long document, repeated rows, no texts and no source."""
    out = [(i, "abc"[i % 3], "word " * (i * 37 % 90 + 1), "x") for i in range(900)]
    out += [(900, "a", "long\ttext here\n" * 3000, "x"), (901, "d", None, "x"), (902, "d", " \n", "x"), (None, None, "one two", "x")]
    return out + [(903, "b", "again and again", "x")] * 200 + [(904, "é", "far " * 40, "x"), (904, "é", "other " * 7, "x")]


def by_hand(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by sharing what is left among the sources below their limit, again and again."""
    sources = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sources)}
    full = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = [s for s in sources if s not in full]
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free} | {s: most * sizes[s] for s in full}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_sources_get_their_targets(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = mixing.mix_sources(docs).collect()
    assert Counter((r.doc_id, r.source, r["size"]) for r in found) == Counter(
        (i, s, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, s, t, _ in rows()
    )
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 2
    targets = by_hand(sizes)
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 5, source


def test_runs_agree_however_rows_are_dealt(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    once, again = (Counter(mixing.mix_sources(d).collect()) for d in (docs, docs.repartition(7)))
    assert once == again


def test_each_document_keeps_its_chance(spark):
    """Long and short documents are taken equally often: half of each length for half of the words."""
    docs = spark.createDataFrame([(i, "s", "w " * (1 + i % 50), "x") for i in range(4000)], SCHEMA)
    found = mixing.mix_sources(docs, weights=(1,), share=0.5).collect()
    by_length = defaultdict(list)
    for r in found:
        by_length[(r["size"] - 1) // 10].append(r.copies)
    shares = {length: sum(c) / len(c) for length, c in by_length.items()}
    assert all(0.43 < s < 0.57 for s in shares.values()), shares


def test_mixed_documents_are_repeated_rows(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    mix = mixing.mix_sources(docs)
    wanted = Counter()
    for r in mix.collect():
        wanted[r.doc_id, r.source, r["size"]] += r.copies
    mixed = mixing.mixed_documents(docs, mix)
    assert mixed.columns == docs.columns
    assert Counter((r.doc_id, r.source, len((r.text or "").split(" ")) if r.doc_id == 903 else 0) for r in mixed.collect())[903, "b", 3] == wanted[903, "b", 3]
    assert mixed.count() == sum(wanted.values())


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(docs).collect() == []
    wordless = spark.createDataFrame([(1, "a", None, "x"), (2, None, " ", "x")], SCHEMA)
    assert [(r.target, r.taken) for r in mixing.mix_sources(wordless).collect()] == [(0, 0)] * 2
