"""Passages of evaluation benchmarks inside a corpus.

All windows of ten consecutive words of the benchmark's questions and answers
go into one Aho-Corasick automaton.  Each text is normalised the same way
(words of letters and digits, A-Z in lower case) and scanned once; matches are
mapped back to the words and characters of the original text.

The benchmark travels to the tasks in blocks of bounded size.  One block holds
any usual benchmark; a larger one is scanned for block by block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.words import LETTERS_DIGITS, Words, blocks, gather

WINDOW_WORDS = 10
#: Benchmark text that one automaton holds; its windows take some fifty times as much memory.
AUTOMATON_BYTES = 2 << 20

_SPANS = "array<struct<start:bigint,end:bigint>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _normalised(words: Words) -> tuple[str, np.ndarray]:
    """The words in lower case with one space around each, two between texts, and where each word starts.

    Bytes become characters one to one, so positions are byte positions.
    """
    lengths = words.ends - words.starts
    places = np.cumsum(lengths + 1) - lengths + words.texts()
    text = np.full(int(lengths.sum()) + len(lengths) + len(words.counts) + 1, 0x20, np.uint8)
    text[gather(places, lengths)] = _LOWER[words.data[gather(words.starts, lengths)]]
    return text.tobytes().decode("latin-1"), places


def _automaton(items: list[tuple[str, str]], size: int) -> tuple[ahocorasick.Automaton, list[tuple[int, list[str]]]]:
    """The automaton of all windows, and for each its number of words and the items that have it."""
    owners: dict[tuple[int, str], set[str]] = defaultdict(set)
    for item, text in items:
        data = np.frombuffer(text.encode(), np.uint8)
        found = Words(data, np.array([0, len(data)]), LETTERS_DIGITS)
        words = _normalised(found)[0].split(" ")[1 : len(found) + 1]
        for at in range(max(1, len(words) - size + 1) if words else 0):
            window = words[at : at + size]
            owners[len(window), f" {' '.join(window)} "].add(item)
    automaton = ahocorasick.Automaton()
    for i, (_, window) in enumerate(owners):
        automaton.add_word(window, i)
    automaton.make_automaton()
    return automaton, [(n, sorted(held)) for (n, _), held in owners.items()]


def _scan(batches: Iterator[pa.RecordBatch], held: Broadcast, size: int, at: int) -> Iterator[pa.RecordBatch]:
    """Add one block's matches; the last three columns hold the words, the hit words and the items so far."""
    automaton, owners = _automaton(held.value, size)
    for batch in batches:
        for low, high, data, offsets in blocks(batch.column(at)):
            words = Words(data, offsets, LETTERS_DIGITS)
            columns = [c[low:high] for c in batch.columns]
            columns[-3] = pa.array(words.counts, pa.int64())
            matches = []
            if owners and len(words):
                text, places = _normalised(words)
                matches = list(automaton.iter(text))
            if matches:
                ends, found = np.array(matches).T
                last = np.searchsorted(places, ends) - 1
                texts = np.searchsorted(words.first, last, side="right") - 1
                hits, items = columns[-2].to_pylist(), columns[-1].to_pylist()
                for i in np.unique(texts).tolist():
                    own = texts == i
                    ids = np.unique(found[own]).tolist()
                    items[i] = sorted({*items[i], *(x for w in ids for x in owners[w][1])})
                    sizes = np.array([owners[w][0] for w in found[own].tolist()])
                    hits[i] = _merged(hits[i], last[own] - sizes + 1 - words.first[i], last[own] + 1 - words.first[i], words.counts[i])
                columns[-2], columns[-1] = pa.array(hits, _SPAN_TYPE), pa.array(items, pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def _merged(before: list[dict], starts: np.ndarray, ends: np.ndarray, n: int) -> list[dict]:
    """Maximal runs of hit words."""
    steps = np.zeros(n + 2, np.int64)
    np.add.at(steps, np.append(starts, [x["start"] for x in before]).astype(int) + 1, 1)
    np.add.at(steps, np.append(ends, [x["end"] for x in before]).astype(int) + 1, -1)
    turns = np.flatnonzero(np.diff(np.cumsum(steps) > 0)).tolist()
    return [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])]


def _characters(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[pa.RecordBatch]:
    """Append the hit words' places as character offsets of the original text."""
    for batch in batches:
        for low, high, data, offsets in blocks(batch.column(at)):
            columns = [c[low:high] for c in batch.columns]
            hits = columns[-2].to_pylist()
            places: list[list[dict]] = [[] for _ in hits]
            if any(hits):
                words = Words(data, offsets, LETTERS_DIGITS)
                for i in (i for i, x in enumerate(hits) if x):
                    before = np.concatenate([[0], np.cumsum((data[offsets[i] : offsets[i + 1]] & 0xC0) != 0x80)])
                    starts, ends = words.starts[words.first[i] :] - offsets[i], words.ends[words.first[i] :] - offsets[i]
                    places[i] = [{"start": int(before[starts[x["start"]]]), "end": int(before[ends[x["end"] - 1]])} for x in hits[i]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(places, _SPAN_TYPE)], [*batch.schema.names, "places"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` with what they share with ``benchmark (item_id, text)``.

    Adds ``n_words``; ``hit_words``, the runs of words inside any occurrence of
    a benchmark window, as ``start`` and ``end`` word numbers from 0;
    ``item_ids``, the benchmark items with such windows, in order; and
    ``hit_characters``, the same runs as character offsets of the text.  Input
    columns of these names are replaced.  An item of fewer words than a window
    is one window; a null or wordless text or item matches nothing, and a null
    ``item_id`` is written as an empty one.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total // AUTOMATON_BYTES + 1
    added = ["n_words", "hit_words", "item_ids", "hit_characters"]
    docs = docs.drop(*added)
    at = docs.columns.index("text")
    out = docs.select(
        "*",
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast(_SPANS).alias("hit_words"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    schema = out.schema
    for k in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect()
        held = spark.sparkContext.broadcast([tuple(x) for x in own])
        out = out.mapInArrow(partial(_scan, held=held, size=size, at=at), schema)
    with_places = out.select("*", F.array().cast(_SPANS).alias("hit_characters")).schema
    return out.mapInArrow(partial(_characters, at=at), with_places)


def n_hit_words() -> F.Column:
    return F.aggregate("hit_words", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each row of ``documents``: its words, those inside passages of ``benchmark``, and the items concerned."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit_words().alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("item_ids") > 0).alias("contaminated"),
    )
