"""Likelihood of texts under a compressor-style language model.

A text is coded byte by byte and bit by bit, as its words in lower case with a
space after each and a line feed at the end.  Each predictor looks at another
context, which may reach back over earlier words: the last one to five bytes,
and the word so far.  It knows how often either bit followed there in the
training texts.  A logistic mixer combines the predictors with weights that it
picks by the longest context known and how often that was seen, and an
adaptive table corrects what remains.  The bits a text takes are its score.

What a byte costs depends on its state only: the byte with the five before it
and the word so far.  So runs of texts are reduced to their distinct states,
Spark counts these over all training texts, and each state is worked out once.
States with the same last three bytes of context meet in one task, which
therefore sees all that followed in every context of three bytes or more;
shorter contexts have few enough followers to be sent along.  The mixer learns
online from every state of the training texts, as often as it occurs, with the
occurrence itself left out of the counts.  Tasks learn side by side and their
weights are averaged.  The commonest states then travel to the texts with what
they cost; the texts' other states are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.tables import stored
from cartlens.llm.words import Words, blocks, gather, mix

#: Bytes of context of the predictors; a last one sees the word so far.
ORDERS = (1, 2, 3, 4, 5)
REACH = max(ORDERS)
#: Text whose distinct states are found together; longer texts are cut between words.
RUN_BYTES = 1 << 20
#: States worked out together, on average.
GROUP_STATES = 400_000
#: Distinct states that a task gathers before it hands them on.
HELD_STATES = 2_000_000
#: States whose values are sent to every task, and as many words; values of all others are joined.
COMMON = 1_500_000
#: States that the mixer predicts before it learns from them.
STEP_STATES = 4096
RATE = 0.1
#: Added to the count of either bit.
UNSEEN = 0.15

_INPUTS = len(ORDERS) + 1
_GATES = 3 * _INPUTS + 1
_BINS = 33
_SPACE, _END = 0x20, 0x0A
#: Stands in place of the recent bytes where a row is about a whole word.
_WORD = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _spelled(words: Words) -> tuple[bytes, np.ndarray]:
    """Each text as it is coded, after ``REACH`` line feeds; and where the texts start, with the end of the last."""
    lengths = words.ends - words.starts
    texts = words.texts()
    before = np.concatenate([[0], np.cumsum(lengths + 1)])
    starts = before[words.first] + (REACH + 1) * np.arange(len(words.counts) + 1)
    data = np.full(int(starts[-1]), _END, np.uint8)
    places = before[:-1] + (REACH + 1) * texts + REACH
    letters = words.data[gather(words.starts, lengths)]
    data[gather(places, lengths)] = np.where((letters >= 0x41) & (letters <= 0x5A), letters + 0x20, letters)
    data[places + lengths] = _SPACE
    return data.tobytes(), starts


def _cut(held: bytes, start: int, end: int) -> Iterator[bytes]:
    """The text between two places in pieces of whole words, each after the ``REACH`` bytes before it."""
    at = start + REACH
    while end - at > RUN_BYTES:
        cut = held.rfind(b" ", at, at + RUN_BYTES) + 1 or held.find(b" ", at + RUN_BYTES, end) + 1
        if not cut:
            break
        yield held[at - REACH : cut]
        at = cut
    yield held[at - REACH : end]


@dataclass(frozen=True)
class Run:
    """States of all bytes of some pieces of texts, and the words that end there.

    ``recent`` holds a byte and the five before it, ``word`` a hash of the word
    so far where that has three bytes or more.  ``order`` sorts the bytes by
    state; ``heads`` are the first ones of each state in that order.
    """

    lengths: np.ndarray
    recent: np.ndarray
    word: np.ndarray
    order: np.ndarray
    heads: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> Run:
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(p) for p in pieces])
        scored = np.ones(len(data), bool)
        scored[((np.cumsum(sizes) - sizes)[:, None] + np.arange(REACH)).ravel()] = False
        recent = data.astype(np.uint64)
        for back in range(1, REACH + 1):
            recent[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
        # The word so far: a running sum of values for byte and place, less the sum at the word's start.
        ends = (data == _SPACE) | (data == _END)
        place = np.arange(len(data))
        start = np.concatenate([[0], np.maximum.accumulate(np.where(ends, place + 1, 0))[:-1]])
        place -= start
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(data + (place.astype(np.uint64) << np.uint64(8))), dtype=np.uint64)])
        word = (sums[:-1] - sums[start])[scored]
        ends, recent, place = np.flatnonzero(ends[scored]), recent[scored], place[scored]
        words = word[ends]
        word[place < 3] = 0
        key = state_keys(recent, word)
        order = sorting(key)
        key = key[order]
        return cls(sizes - REACH, recent, word, order, np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])), ends, words)

    def pieces(self) -> np.ndarray:
        """Where each piece starts."""
        return np.cumsum(self.lengths) - self.lengths


def state_keys(recent: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(recent ^ (word * _ODD))


def sorting(hashes: np.ndarray) -> np.ndarray:
    """Indices that sort the hashes.

    Sorting values is many times faster than sorting indices, so each index
    takes the place of its hash's last bits.  Only if these matter, which is
    rare, are the indices sorted themselves.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & low).astype(np.int64)
    found = hashes[order]
    return np.argsort(hashes) if (found[1:] < found[:-1]).any() else order


def _pieces(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[int, int, bytes]]:
    """Number of the text in the batch, its id and each of its pieces."""
    for low, high, data, offsets in blocks(texts):
        spelled, starts = _spelled(Words(data, offsets))
        for i, own, start, end in zip(range(low, high), ids[low:high].to_pylist(), starts, starts[1:]):
            for piece in _cut(spelled, start, end):
                yield i, own, piece


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, tuple, Run]]:
    """Runs of pieces, with the number of each piece's text in the task and its id."""
    held, size, before = [], 0, 0
    for batch in batches:
        for i, own, piece in _pieces(batch.column(0), batch.column(1)):
            if held and size + len(piece) > RUN_BYTES:
                rows, ids, pieces = zip(*held)
                yield np.array(rows), ids, Run.of(list(pieces))
                held, size = [], 0
            held.append((before + i, own, piece))
            size += len(piece)
        before += len(batch)
    if held:
        rows, ids, pieces = zip(*held)
        yield np.array(rows), ids, Run.of(list(pieces))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct states and words of a task's texts, and how often those that teach have them."""
    held: list[tuple] = []
    for _, teaches, run in _runs(batches):
        weight = np.repeat(np.array(teaches, np.int64), run.lengths)
        first = run.order[run.heads]
        held.append((run.recent[first], run.word[first], np.add.reduceat(weight[run.order], run.heads)))
        held.append((np.full(len(run.words), _WORD), run.words, weight[run.ends]))
        if sum(len(n) for *_, n in held) > HELD_STATES:
            held = [_merged(held)]
            if len(held[0][0]) > HELD_STATES // 2:
                yield _sent(held.pop())
    if held:
        yield _sent(_merged(held))


def _merged(held: list[tuple]) -> tuple:
    recent, word, n = (np.concatenate(x) for x in zip(*held))
    keys = state_keys(recent, word)
    order = sorting(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return recent[order[heads]], word[order[heads]], np.add.reduceat(n[order], heads)


def _sent(states: tuple) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in states], ["recent", "word", "n"])


def _followers(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For keys of context and next byte: how often the context occurred, then how often with each further bit of the byte."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    out = np.empty((9, len(keys)), np.float32)
    for bits in range(9):
        node = keys >> np.uint64(8 - bits)
        heads = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        out[bits, order] = np.repeat(np.add.reduceat(counts, heads), np.diff(np.append(heads, len(keys))))
    return out


class States:
    """What the predictors know of states that share their last three bytes of context with no other group.

    The states are in the order of their hashes, thus mixed well and always in the same way.
    """

    def __init__(self, table: pa.Table, short: tuple[np.ndarray, np.ndarray]):
        recent, word = (table.column(c).to_numpy().view(np.uint64) for c in ("recent", "word"))
        self.order = sorting(state_keys(recent, word))
        recent, word = recent[self.order], word[self.order]
        self.counts = table.column("c").to_numpy()[self.order].astype(float)
        keys, counts = short
        place = np.searchsorted(keys, recent & np.uint64(0xFFFFFF))
        self.seen = []
        for order in ORDERS:
            mask = np.uint64((1 << 8 * (order + 1)) - 1)
            self.seen.append(_followers(keys & mask, counts)[:, place] if order < 3 else _followers(recent & mask, self.counts))
        so_far = _followers((word << np.uint64(8)) | (recent & np.uint64(0xFF)), self.counts)
        so_far[:, word == 0] = 0
        self.seen.append(so_far)

    def inputs(self, bit: int, own: slice, without: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Each predictor's log odds of the bit that comes, and the gate; ``without`` so many of the state's occurrences."""
        odds, gate = [], 0
        for k, seen in enumerate(self.seen):
            total, same = np.maximum(seen[bit, own] - without, 0), np.maximum(seen[bit + 1, own] - without, 0)
            odds.append(np.log((same + UNSEEN) / (total - same + UNSEEN)))
            gate = np.where(total > 0, 1 + 3 * k + (total > 3) + (total > 30), gate)
        return np.column_stack(odds), gate


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -14, 14)))


def _bin(odds: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(odds, -8, 8) + 8) * (_BINS - 1) / 16).astype(np.int64)


@dataclass
class Mixer:
    """Weights for each gate; and for gate and odds, how often a bit was predicted and how often it came."""

    weights: np.ndarray
    mass: np.ndarray
    predicted: np.ndarray
    came: np.ndarray

    @classmethod
    def fresh(cls) -> Mixer:
        return cls(np.full((_GATES, _INPUTS), 0.3), np.zeros((_GATES, 1)), *np.zeros((2, _GATES, _BINS)))

    def odds(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", inputs, self.weights[gate])

    def learn(self, inputs: np.ndarray, gate: np.ndarray, counts: np.ndarray) -> None:
        """Predict bits that come ``counts`` times, then move the weights towards them."""
        odds = self.odds(inputs, gate)
        mass = np.bincount(gate, counts, _GATES)[:, None]
        slope = ((1 - _squash(odds)) * counts)[:, None] * inputs
        self.weights += RATE * np.column_stack([np.bincount(gate, s, _GATES) for s in slope.T]) / np.maximum(mass, 1)
        self.mass += mass
        # The other bit was predicted with the opposite odds and did not come.
        came, other = (np.bincount(gate * _BINS + _bin(x), counts, _GATES * _BINS).reshape(_GATES, _BINS) for x in (odds, -odds))
        self.came += came
        self.predicted += came + other

    def chance(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Probability of the bit that comes."""
        odds = self.odds(inputs, gate)
        refined = (self.came + 50 * _squash(np.linspace(-8, 8, _BINS))) / (self.predicted + 50)
        return np.clip((_squash(odds) + refined[gate, _bin(odds)]) / 2, 1e-6, 1 - 1e-6)

    def cells(self) -> np.ndarray:
        """All numbers in a row, such that those of several mixers can be added up."""
        return np.concatenate([x.ravel() for x in (self.weights * self.mass, self.mass, self.predicted, self.came)])

    @classmethod
    def averaged(cls, cells: np.ndarray) -> Mixer:
        weights, mass, predicted, came = np.split(cells, np.cumsum([_GATES * _INPUTS, _GATES, _GATES * _BINS]))
        weights, mass = weights.reshape(_GATES, -1), mass.reshape(_GATES, 1)
        weights = np.where(mass > 0, weights / np.maximum(mass, 1), cls.fresh().weights)
        return cls(weights, mass, predicted.reshape(_GATES, -1), came.reshape(_GATES, -1))


def _learned(states: States) -> pa.Table:
    """A mixer's numbers after all states of a group, each with an occurrence or more in training texts."""
    mixer = Mixer.fresh()
    for at in range(0, len(states.counts), STEP_STATES):
        own = slice(at, at + STEP_STATES)
        for bit in range(8):
            mixer.learn(*states.inputs(bit, own, without=1), states.counts[own])
    cells = mixer.cells()
    return pa.table({"cell": np.arange(len(cells)), "value": cells})


def _spent(states: States, mixer: Mixer) -> np.ndarray:
    """The bits that the byte of each state takes, in the order of the table."""
    bits = np.zeros(len(states.counts))
    for at in range(0, len(bits), 1 << 16):
        own = slice(at, at + (1 << 16))
        for bit in range(8):
            bits[own] -= np.log2(mixer.chance(*states.inputs(bit, own)))
    out = np.empty(len(bits))
    out[states.order] = bits
    return out


@dataclass(frozen=True)
class Common:
    """Ascending keys of the commonest states or words, and their values."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, values: DataFrame) -> Common:
        """Those that occur most often, at most ``COMMON``: all whose count has some number of binary digits or more."""
        digits = F.length(F.bin("c")) * (F.col("c") > 0).cast("int")
        least, n = 0, 0
        for level, more in sorted(values.groupBy(digits).count().collect(), reverse=True):
            n += more
            if n > COMMON:
                least = level + 1
                break
        table = values.where(digits >= least).select("key", "value").toArrow()
        keys = table.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return cls(keys[order], table.column("value").to_numpy()[order])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Their values, not a number where a key is not among the common ones."""
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.values[place], np.nan)


def _lists(keys: np.ndarray, pieces: np.ndarray, n: int) -> pa.Array:
    """The keys of each piece."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(pieces, minlength=n))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64)))


def _scored(batches: Iterator[pa.RecordBatch], states: Common, words: Common) -> Iterator[pa.RecordBatch]:
    """Sums over each piece of a text, from what its states cost and how often its words occur; and the keys still to be looked up."""
    part = TaskContext.get().partitionId()
    for rows, ids, run in _runs(batches):
        n, size = len(rows), np.diff(np.append(run.heads, len(run.order)))
        first = run.order[run.heads]
        bits = np.empty(len(run.order))
        bits[run.order] = np.repeat(states.find(state_keys(run.recent[first], run.word[first])), size)
        open_states = np.flatnonzero(np.isnan(bits))
        word_keys = state_keys(np.full(len(run.words), _WORD), run.words)
        distinct, which = np.unique(word_keys, return_inverse=True)
        counts = words.find(distinct)[which]
        open_words = np.isnan(counts)
        piece_of = lambda places: np.searchsorted(run.pieces(), places, side="right") - 1
        own = piece_of(run.ends)
        columns = {
            "row": pa.array((part << 40) + rows),
            "doc_id": pa.array(ids, pa.int64()),
            "n_bytes": pa.array(run.lengths),
            "n_tokens": pa.array(np.bincount(own, minlength=n)),
            "n_known": pa.array(np.bincount(own[counts > 0], minlength=n)),
            "plain": pa.array(np.bincount(own, np.where(open_words, 0, np.log10(counts + 0.5)), n)),
            "bits": pa.array(np.add.reduceat(np.nan_to_num(bits), run.pieces())),
            "states": _lists(state_keys(run.recent[open_states], run.word[open_states]), piece_of(open_states), n),
            "words": _lists(word_keys[open_words], own[open_words], n),
        }
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def score_texts(docs: DataFrame, teaches: F.Column) -> DataFrame:
    """Scores of ``docs (doc_id, text)`` under models of those of its texts for which ``teaches`` is true.

    Tokens are the words with A-Z in lower case and one end for each text.
    Returns for each row ``doc_id``; ``n_tokens``; ``n_known``, those that occur in the training
    texts; ``train_tokens``; ``base_score``, the log10 probability by smoothed
    word counts; ``score``, that of the mixing model; and ``bits_per_byte``, what the model
    takes for a byte of the text, with one byte between words and one at the end.
    A null text is empty: it has its end only.  Repeated rows are scored each,
    and each teaches.  Other columns are ignored.
    """
    spark = docs.sparkSession
    found = docs.select(F.coalesce(teaches, F.lit(False)), "text").mapInArrow(_counts, "recent bigint, word bigint, n bigint")
    counted = stored(found.groupBy("recent", "word").agg(F.sum("n").alias("c")))
    words, states = counted.where(F.col("recent") == -1), counted.where(F.col("recent") != -1)
    train_tokens, kinds = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()

    # At most one row for any three bytes.
    short = states.groupBy(F.col("recent").bitwiseAND(0xFFFFFF).alias("key")).agg(F.sum("c").alias("c")).orderBy("key").toArrow()
    held = spark.sparkContext.broadcast((short.column("key").to_numpy().astype(np.uint64), short.column("c").to_numpy().astype(float)))
    groups = states.count() // GROUP_STATES + 1
    group = F.pmod(F.xxhash64(F.shiftright("recent", 8).bitwiseAND(0xFFFFFF)), F.lit(groups))

    def learn(table: pa.Table) -> pa.Table:
        return _learned(States(table, held.value))

    cells = np.zeros(len(Mixer.fresh().cells()))
    for cell, value in states.where("c > 0").groupBy(group).applyInArrow(learn, "cell bigint, value double").groupBy("cell").agg(F.sum("value")).collect():
        cells[cell] = value
    mixer = Mixer.averaged(cells)

    def spend(table: pa.Table) -> pa.Table:
        keys = state_keys(*(table.column(c).to_numpy().view(np.uint64) for c in ("recent", "word")))
        return pa.table({"key": keys.view(np.int64), "c": table.column("c"), "value": _spent(States(table, held.value), mixer)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = state_keys(*(batch.column(i).to_numpy().view(np.uint64) for i in (0, 1)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(2), batch.column(2).cast(pa.float64())], ["key", "c", "value"])

    schema = "key bigint, c bigint, value double"
    costs, known = stored(states.groupBy(group).applyInArrow(spend, schema)), words.mapInArrow(count, schema)
    common = spark.sparkContext.broadcast((Common.of(costs), Common.of(known)))
    scored = stored(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            lambda batches: _scored(batches, *common.value),
            "row bigint, doc_id bigint, n_bytes bigint, n_tokens bigint, n_known bigint, plain double, bits double, "
            "states array<bigint>, words array<bigint>",
        )
    )
    # Values of the rarer states and words are joined.
    zero = F.lit(0)
    more_bits = scored.select("row", F.explode("states").alias("key")).join(costs, "key").select("row", F.col("value").alias("bits"))
    more_words = scored.select("row", F.explode("words").alias("key")).join(known, "key")
    parts = (
        scored.drop("states", "words")
        .unionByName(more_bits, allowMissingColumns=True)
        .unionByName(more_words.select("row", (F.col("c") > 0).cast("bigint").alias("n_known"), F.log10(F.col("c") + 0.5).alias("plain")), allowMissingColumns=True)
    )
    whole = parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *[F.coalesce(F.sum(c), zero).alias(c) for c in ("n_bytes", "n_tokens", "n_known", "plain", "bits")]
    )
    floor = math.log10(train_tokens + 0.5 * (kinds + 1))
    return whole.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("plain") - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``, learned from four fifths of them; the others are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
