"""Removal of passages that an earlier document already has.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash.
Spark deals the hashes out by value and finds, for each one, the smallest
document that holds it; windows that also start in a smaller document are
repeated.  Overlapping repeated windows merge into maximal intervals, which
are cut from the text.

A task sends the hashes of a few thousand documents as sorted, compressed
arrays, one row for each range of hash values.  A window that occurs in many
of these documents is settled on the spot and sent once, so a passage shared by a large part
of the corpus adds one entry per run of documents, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.tables import free_name
from cartlens.llm.words import Words, blocks, window_starts, windows

WINDOW_WORDS = 13
#: Text behind one range of hash values: about a million windows.
RANGE_BYTES = 6 << 20
LEAST_RANGES = 64
#: Text whose windows are sorted together.
RUN_BYTES = 8 << 20
#: Where a null doc_id stands in the order of documents.
LAST_ID = (1 << 63) - 1

_SENT = "part int, ids binary, hashes binary, doc_id bigint"


def _packed(values: np.ndarray) -> bytes:
    """64-bit values with equal-rank bytes side by side, compressed."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _unpacked(held: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(held, n * 8, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _earliest(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For windows sorted by hash: where each hash begins, and whether a smaller document has the window too."""
    heads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    smallest = np.minimum.reduceat(ids, heads)
    return heads, ids > np.repeat(smallest, np.diff(np.append(heads, len(ids))))


def _by_document(hashes: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(ids, kind="stable")
    hashes, ids = hashes[order], ids[order]
    cuts = np.flatnonzero(ids[1:] != ids[:-1]) + 1
    for at, held in zip([0, *cuts.tolist()], np.split(hashes, cuts)):
        if len(held):
            yield int(ids[at]), np.unique(held).tobytes()


def _window_hashes(batches: Iterator[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Windows by range of hash values; windows known to be repeated go to their document as they are."""
    for batch in batches:
        for low, high, data, offsets in blocks(batch.column(1), RUN_BYTES):
            words = Words(data, offsets)
            whole = np.flatnonzero(window_starts(words, size))
            if not len(whole):
                continue
            hashes = windows(words.hashes(), size)[whole]
            ids = np.repeat(batch.column(0)[low:high].to_numpy(zero_copy_only=False), words.counts)[whole]
            order = np.argsort(hashes)
            hashes, ids = hashes[order], ids[order]
            heads, repeated = _earliest(hashes, ids)
            known = list(_by_document(hashes[repeated], ids[repeated]))
            smallest = np.minimum.reduceat(ids, heads)
            hashes = hashes[heads]
            part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            sent = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if a < b]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([p for p, _, _ in sent] + [i % parts for i, _ in known], pa.int32()),
                    pa.array([_packed(smallest[a:b]) for _, a, b in sent] + [None] * len(known), pa.binary()),
                    pa.array([_packed(hashes[a:b]) for _, a, b in sent] + [h for _, h in known], pa.binary()),
                    pa.array([b - a for _, a, b in sent] + [i for i, _ in known], pa.int64()),
                ],
                ["part", "ids", "hashes", "doc_id"],
            )


def _repeated_windows(table: pa.Table) -> pa.Table:
    """The repeated windows of one range of hash values, by document."""
    found: list[tuple[int, bytes]] = []
    hashes, ids = [], []
    for packed, held, number in zip(*(table.column(c).to_pylist() for c in ("ids", "hashes", "doc_id"))):
        if packed is None:
            found.append((number, held))
        else:
            hashes.append(_unpacked(held, number))
            ids.append(_unpacked(packed, number).view(np.int64))
    if hashes:
        all_hashes, all_ids = np.concatenate(hashes), np.concatenate(ids)
        order = np.argsort(all_hashes)
        all_hashes, all_ids = all_hashes[order], all_ids[order]
        repeated = _earliest(all_hashes, all_ids)[1]
        found += _by_document(all_hashes[repeated], all_ids[repeated])
    return pa.table([pa.array([i for i, _ in found], pa.int64()), pa.array([h for _, h in found], pa.binary())], ["doc_id", "hashes"])


def _without_repeats(batches: Iterator[pa.RecordBatch], size: int, at: int) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated windows; ``at`` is the text's column, the last one holds the windows' hashes."""
    for batch in batches:
        columns = batch.columns
        for low, high, data, offsets in blocks(columns[at], RUN_BYTES):
            words = Words(data, offsets)
            hashes = windows(words.hashes(), size)
            texts, removed = columns[at][low:high].to_pylist(), np.zeros(high - low, np.int64)
            for i, held in enumerate(columns[-1][low:high].to_pylist()):
                first, count = int(words.first[i]), int(words.counts[i])
                if not held or count < size:
                    continue
                own = hashes[first : first + count - size + 1]
                starts = np.flatnonzero(np.isin(own, np.frombuffer(b"".join(held), np.uint64)))
                steps = np.zeros(count + 1, np.int64)
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + size, -1)
                cut = np.cumsum(steps[:-1]) > 0
                removed[i] = cut.sum()
                # Each kept stretch runs up to the next word's start, so the white space between kept words stays.
                turns = np.flatnonzero(np.diff(np.concatenate([[True], cut, [True]])))
                begins = np.append(words.starts[first : first + count], offsets[i + 1])
                kept = b"".join(data[begins[a] : begins[b]].tobytes() for a, b in zip(turns[::2], turns[1::2]))
                texts[i] = kept.decode()
            out = [c[low:high] for c in columns[:-1]]
            out[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*out, pa.array(words.counts, pa.int64()), pa.array(removed)], [str(i) for i in range(len(out) + 2)]
            )


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from ``text``, and ``n_words`` and ``n_removed``.

    A word goes if a window of ``size`` words that covers it also starts in a
    document with a smaller ``doc_id``; windows are judged on the texts as
    they came, case and punctuation included.  A null or blank text has no
    words and stays as it is, as does a text shorter than a window.  Rows that
    share a ``doc_id`` do not count against each other; a null ``doc_id`` comes
    after all others.  Other columns pass through; of the input's own columns
    ``n_words`` and ``n_removed`` are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID))
    size_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_RANGES, size_bytes // RANGE_BYTES)
    repeated = (
        docs.select(order.alias("doc_id"), "text")
        .mapInArrow(partial(_window_hashes, size=size, parts=parts), _SENT)
        .groupBy("part")
        .applyInArrow(_repeated_windows, "doc_id bigint, hashes binary")
        .groupBy("doc_id")
        .agg(F.collect_list("hashes").alias("hashes"))
    )
    key, held = free_name(docs, "order_key"), free_name(docs, "repeated_windows")
    joined = docs.withColumn(key, order).join(repeated.select(F.col("doc_id").alias(key), F.col("hashes").alias(held)), key, "left")
    schema = docs.select("*", F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed")).schema
    return joined.select(*docs.columns, held).mapInArrow(partial(_without_repeats, size=size, at=docs.columns.index("text")), schema)


def repeated_passage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each row of ``documents``: its words, how many are removed as repeated, and a digest of those kept."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
