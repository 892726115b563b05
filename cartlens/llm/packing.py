"""Packing of tokenised documents into training sequences of one length.

Only texts longer than a sequence are cut.  The pieces are then packed by
length: the number of pieces of each length is all that the plan needs, so the
plan is made on at most ``size`` counts however large the corpus is.  It looks
up which single, pair or triple of lengths fills the gap beside a long piece
exactly, consumes such combinations as often as the counts allow, and fills
what is left best-fit.  Spark then numbers the pieces of each length and hands
them their places.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.tables import stored
from cartlens.llm.words import blocks, gather, hash_spans

SEQUENCE_TOKENS = 1024
#: Token that ends each document.
END = 2

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"

#: Bytes that cannot begin white space; the split pattern never joins a space before one to what precedes it.
_SOLID = np.zeros(256, bool)
_SOLID[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def load_vocabulary(definition: str) -> tuple[tiktoken.Encoding, np.ndarray, dict[bytes, int]]:
    """The encoder of a byte-level BPE tokenizer file's text, the bytes of each token, and the ids of added tokens.

    Ids follow the order of the merges in these files, so they serve as merge ranks.
    """
    held = json.loads(definition)
    added = held.get("added_tokens", [])
    if any(x.get(option) for x in added for option in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them are not supported")
    special = {x["content"] for x in added}
    of_character = _byte_characters()
    ranks = {bytes(of_character[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, i in ranks.items():
        sizes[i] = len(token)
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes, {
        x["content"].encode(): x["id"] for x in added
    }


def _added_spans(data: np.ndarray, offsets: np.ndarray, added: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Where added tokens begin and end; none runs from one text into the next."""
    spans: list[tuple[int, int]] = []
    if added:
        held, pattern = data.tobytes(), re.compile(b"|".join(re.escape(x) for x in sorted(added, key=len, reverse=True)))
        if pattern.search(held):
            for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                spans += [found.span() for found in pattern.finditer(held, low, high)]
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    return starts, ends


def token_ids(data: np.ndarray, offsets: np.ndarray, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the texts one after another, and where each text's ids begin.

    Texts are cut around added tokens, which have ids of their own, and at
    spaces that always begin a token; each distinct part is encoded once and
    its ids are copied to all its places.
    """
    encoder, sizes, added = load_vocabulary(definition)
    spaces = np.flatnonzero((data[:-1] == 0x20) & _SOLID[data[1:]])
    filled = offsets[:-1][np.diff(offsets) > 0]
    added_starts, added_ends = _added_spans(data, offsets, added)
    if len(added_starts):
        # White space before an added token ends a stretch of text, and spaces inside one begin nothing.
        before = np.searchsorted(added_starts, spaces + 1, side="right") - 1
        spaces = spaces[(before < 0) | (spaces >= added_ends[before])]
        filled = np.union1d(filled, np.concatenate([added_starts, added_ends[added_ends < len(data)]]))
    starts = np.union1d(spaces, filled)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint32), first
    keys = hash_spans(data, starts, ends)
    # Parts that open a stretch of text other than with such a space would run into the part they follow.
    bare = ~np.isin(starts, spaces)
    keys[bare] ^= np.uint64(0x5555555555555555)
    _, sample, which = np.unique(keys, return_index=True, return_inverse=True)
    joined = sample[~bare[sample]]
    text = data[gather(starts[joined], ends[joined] - starts[joined])].tobytes().decode()
    ids = [encoder.encode_to_numpy(text, disallowed_special=()).astype(np.uint32)]
    token_ends = np.cumsum(sizes[ids[0]])
    begins, counts = np.zeros(len(sample), np.int64), np.zeros(len(sample), np.int64)
    stops = np.searchsorted(token_ends, np.cumsum(ends[joined] - starts[joined]), side="right")
    counts[~bare[sample]] = np.diff(stops, prepend=0)
    begins[~bare[sample]] = stops - np.diff(stops, prepend=0)
    total = len(ids[0])
    for i in np.flatnonzero(bare[sample]).tolist():
        part = data[starts[sample[i]] : ends[sample[i]]].tobytes()
        own = [added[part]] if part in added else encoder.encode_ordinary(part.decode())
        ids.append(np.array(own, np.uint32))
        begins[i], counts[i] = total, len(own)
        total += len(own)
    lengths = counts[which]
    places = np.concatenate([[0], np.cumsum(lengths)])
    return np.concatenate(ids)[gather(begins[which], lengths)], places[first]


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, size: int, end: int) -> Iterator[pa.RecordBatch]:
    part, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        for low, high, data, offsets in blocks(batch.column(1)):
            ids, begins = token_ids(data, offsets, definition)
            rows = []
            for doc, a, b in zip(batch.column(0)[low:high].to_pylist(), begins[:-1].tolist(), begins[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end)).astype("<u4")
                cuts = [0, *range((len(own) - 1) % size + 1, len(own) + 1, size)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc, piece, start, stop - start, zlib.crc32(own[start:stop]), part, seen[stop - start]))
                    seen[stop - start] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i in (1, 5) else pa.int64()) for i, c in enumerate(zip(*rows))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
            )


def _exact(left: np.ndarray, gap: int, most: int = 3) -> list[int] | None:
    """One to ``most`` available lengths that add up to the gap."""
    if left[gap]:
        return [gap]
    if most == 1:
        return None
    longer = np.arange(gap - 1, (gap - 1) // 2, -1)
    pairs = longer[(left[longer] > 0) & (left[gap - longer] > (longer * 2 == gap))]
    if len(pairs):
        return [int(pairs[0]), gap - int(pairs[0])]
    if most > 2:
        for longest in range(gap - 2, (gap - 1) // 3, -1):
            if left[longest]:
                left[longest] -= 1
                rest = _exact(left, gap - longest, 2)
                left[longest] += 1
                if rest:
                    return [longest, *rest]
    return None


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """How to fill sequences: ``(times, lengths)``, each piece used once.

    ``counts`` has the number of pieces for each length below ``size``.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for longest in range(size - 1, 0, -1):
        while left[longest]:
            left[longest] -= 1
            chosen, gap = [longest], size - longest
            while gap and left[1 : gap + 1].any():
                more = _exact(left, gap) or [int(np.flatnonzero(left[: gap + 1])[-1])]
                chosen += more
                gap -= sum(more)
                for length in more:
                    left[length] -= 1
            uses = Counter(chosen)
            again = min(int(left[length]) // n for length, n in uses.items())
            for length, n in uses.items():
                left[length] -= again * n
            plan.append((again + 1, chosen))
    return plan


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end: int = END) -> DataFrame:
    """Places of all documents in sequences of at most ``size`` tokens.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer.  Each row of
    ``docs (doc_id, text)`` is its token ids and then ``end``; a null text is
    empty.  Longer ones are cut from the back into pieces of ``size`` tokens, so only
    the first piece may be shorter.  Returns per piece ``doc_id, piece, start,
    length, ids_crc32, sequence_id, offset``: which ids of the document it
    holds, their checksum, and where they stand.  Rows are packed one by one,
    repeated or not; other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = stored(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            partial(_pieces, definition=tokenizer, size=size, end=end), _PIECES
        )
    )
    by_part = stored(pieces.where(F.col("length") < size).groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    slots, used, sequence = [], Counter(), 0
    for times, lengths in plan_sequences(counts, size):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], used[length] + times, sequence - used[length], offset))
            used[length] += times
            offset += length
        sequence += times
    slots = spark.createDataFrame(slots, "length bigint, low bigint, high bigint, shift bigint, offset bigint")

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = (
        pieces.where(F.col("length") < size)
        .join(numbered, ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("nth"))
        .join(F.broadcast(slots), "length")  # a few slots for each length below the sequence's
        .where("rank >= low and rank < high")
        .withColumn("sequence_id", F.col("rank") + F.col("shift"))
    )
    whole = pieces.where(F.col("length") == size).select(
        "*", (F.monotonically_increasing_id() + sequence).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return placed.select(columns).unionByName(whole.select(columns))


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's text; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of ``documents`` packed into sequences of 1024 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), read_tokenizer())
