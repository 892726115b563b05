"""Near-duplicate groups, repeated passages and embeddings against brute force."""

import math

import numpy as np
import pytest

from cartlens.llm.components import connected_components
from cartlens.llm.embedding_duplicates import embedding_duplicates
from cartlens.llm.near_duplicates import _signature, near_duplicates
from cartlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import DOCUMENTS, documents


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(nodes, linked):
    """Smallest node that links lead to, by passing on the smaller one until nothing changes."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (2, 1)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}
    assert len(found) == 70


def test_near_duplicates_match_all_pairs(spark):
    rows = documents()
    found = near_duplicates(spark.createDataFrame(rows, DOCUMENTS), min_percent=85).collect()
    assert len(found) == len(rows)
    sets = {i: shingles(text) for i, text, *_ in rows if i is not None}
    linked = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    expected = groups(sets, linked)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)
    assert sorted((r.component_id or 0, r.kept) for r in found if r.doc_id is None) == [(0, True), (3, False)]


def test_copies_are_found_among_many_forms_with_different_entries(spark):
    def filled(i, *places):
        return " ".join(f"entry{i}" if k in places else f"word{k}" for k in range(100))

    # All overlap by less than 80 percent, but for the last two, which overlap by 86; four others have less of their own than these.
    texts = [filled(i, 10, 11, 12, 20 + 5 * (i % 15)) for i in range(2500)]
    texts += [filled(2500 + i, k, k + 1) for i, k in enumerate((25, 40, 65, 80))]
    texts += [filled(i, 10, 11, 12) for i in (2504, 2505)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), min_percent=85).collect()
    assert {r.doc_id: r.component_id for r in found if r.component_id != r.doc_id} == {2505: 2504}


def test_repeated_passages_match_direct_search(spark):
    rows = [r for r in documents() if r[0] is not None]
    cleaned = remove_repeated_passages(spark.createDataFrame(rows, DOCUMENTS))
    assert cleaned.columns == ["doc_id", "text", "lang", "kept", "n_words", "n_removed"]
    first = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    texts = {i: text for i, text, *_ in rows}
    for r in cleaned.collect():
        words = (texts[r.doc_id] or "").encode().split()
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < r.doc_id for j in range(k, k + 13)}
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert (r.text or "").encode().split() == [w for j, w in enumerate(words) if j not in gone]
        if not gone:
            assert r.text == texts[r.doc_id]


def test_embeddings_match_all_pairs(spark):
    def vector(*x):
        return [float(v) for v in x]

    rows = [
        (1, vector(1, 0, 0), 0), (2, vector(1, 0.1, 0), 0), (3, vector(2, 0, 0), 0), (4, vector(1, 0.4, 0.1), 0), (5, vector(1, 0, 0), 1),
        (6, vector(1, 0, 0), None), (7, vector(0, 0, 0), 0), (8, None, 0), (9, [], 0), (10, [1.0, None, 0.0], 0), (11, vector(math.nan, 1, 0), 0),
        (12, vector(1, 0), 0), (13, vector(1, 0, 0), 0), (14, vector(0, 1, 0), 0),
    ]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    good = {i: v for i, v, label in rows if label == 0 and i in (1, 2, 3, 4, 13, 14)}
    linked = [(a, b) for a in good for b in good if a != b and cosine(good[a], good[b]) >= 0.93]
    expected = groups([r[0] for r in rows], linked)
    for i in expected:
        assert found[i] == (sum(a == i for a, _ in linked), expected[i], expected[i] == i)


@pytest.mark.parametrize("operator, schema", [
    (near_duplicates, DOCUMENTS), (remove_repeated_passages, DOCUMENTS), (embedding_duplicates, "vec_id bigint, embedding array<float>, label int"),
])
def test_empty_tables(spark, operator, schema):
    assert operator(spark.createDataFrame([], schema)).collect() == []


def test_signatures_never_tell_near_sets_apart():
    """Signatures differ in no more bits than sets in shingles, and tell most pairs below the threshold."""
    random = np.random.default_rng(9)
    told = 0
    for _ in range(300):
        common = random.integers(0, 1 << 63, random.integers(1, 400), np.uint64)
        one, other = (np.concatenate([common, random.integers(0, 1 << 63, random.integers(0, 200), np.uint64)]) for _ in range(2))
        bits = sum(int(x).bit_count() for x in (_signature(one) ^ _signature(other)).view(np.uint64))
        apart = len(one) + len(other) - 2 * len(common)
        assert bits <= apart
        told += 100 * len(common) < 80 * (len(common) + apart) and bits * 180 > (len(one) + len(other)) * 20
    assert told > 200
