"""Mixing document sources to target weights by pivotal rounding.

A source that is to give more or fewer words than it has asks for a fractional
number of copies of each document.  Pairs of documents of similar length
settle these fractions: words move at random from one to the other until one of
them is taken a whole number of times, while the words of both together stay
the same.  The other one goes on to meet the next.  Documents meet in small
groups and what a group leaves open meets in the groups of the next level, so
that a source of any size is settled in a few passes.

Everything is a DataFrame expression; random numbers are hashes of the
documents, so that runs agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.tables import free_name, stored
from cartlens.operators.conform import number_rows

#: Documents, or open ones of the level before, that meet in one group on average.
GROUP = 64
#: Documents of one octave of lengths that stay open to the end, so that the last choices can meet the target.
SPARE = 4

_WHITE_SPACE = " \t\n\x0b\f\r"
_KEY = ["doc_id", "text_hash", "repeat"]


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for a null."""
    trimmed = F.btrim(F.col(text), F.lit(_WHITE_SPACE))
    return F.coalesce(F.length(F.regexp_replace(trimmed, r"\S++\s*+", "x")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target, number`` for each source of ``sizes (source, source_size)``.

    The targets add up to ``share`` of all sizes and stand to each other as
    the weights, which repeat over the sources in code point order, null last.
    No target is above ``most`` times its source's size: what is beyond goes
    to the other sources by weight.
    """
    numbered = number_rows(sizes.orderBy(F.col("source").asc_nulls_last()), "number", start=0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = stored(numbered.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * float(most)))
    words, n_full, level = None, 0, 0.0
    while True:
        full = F.col("limit") <= F.col("weight") * level
        now = sources.agg(
            F.sum("source_size").alias("words"),
            F.count_if(full).alias("n_full"),
            F.coalesce(F.sum(F.when(full, F.col("limit"))), F.lit(0.0)).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if words is not None and now.n_full == n_full or not now.weight:
            break
        words, n_full = now.words, now.n_full
        level = (share * words - now.taken) / now.weight
    target = F.when(full, F.col("limit")).otherwise(F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"), "number")


def _draw(level: int) -> Column:
    """A random number from 0 to 1 that each document keeps for one level."""
    return F.pmod(F.xxhash64(*_KEY, F.lit(level)), F.lit(1 << 52)) / float(1 << 52)


def _meet(state: Column, new: Column) -> Column:
    """The open document of a group meets the next: one is settled, the other keeps what is left of their words."""
    old, settled = state["open"], state["settled"]
    words = old["words"] + new["words"]
    least, greatest = F.greatest(F.lit(0.0), words - new["size"]), F.least(old["size"].cast("double"), words)
    # On average the old one keeps its words.
    gains = new["draw"] * (greatest - least) < old["words"] - least
    old_is_done = F.when(gains, words >= old["size"]).otherwise(words <= new["size"])
    done = F.when(old_is_done, old).otherwise(new)
    taken = old_is_done == gains
    still = F.when(old_is_done, new).otherwise(old)
    left = F.greatest(F.lit(0.0), words - F.when(taken, done["size"]).otherwise(0))
    return F.struct(
        still.withField("words", left).alias("open"),
        F.array_append(settled, done.withField("taken", taken)).alias("settled"),
    )


def _close(state: Column, new: Column) -> Column:
    """Take the next smaller open document at random, unless the smaller ones could not make up for it."""
    need, below = state["need"], state["below"] - new["size"]
    may_take, may_leave = need >= new["size"], need <= below
    nearer = new["size"] - need < need - below
    taken = F.when(may_take & may_leave, new["draw"] * new["size"] < new["words"]).when(may_take | may_leave, may_take).otherwise(nearer)
    return F.struct(
        (need - F.when(taken, new["size"]).otherwise(0)).alias("need"),
        below.alias("below"),
        F.array_append(state["settled"], new.withField("taken", taken)).alias("settled"),
    )


def _nothing_settled(units: str) -> Column:
    return F.filter(F.transform(units, lambda u: u.withField("taken", F.lit(False))), lambda u: F.lit(False))


def _rounded(units: DataFrame) -> DataFrame:
    """``number``, the key, ``size`` and ``taken`` for ``units (number, key, size, words)``.

    ``words`` is the open part of each unit's size; within a source the sizes
    of those taken add up to nearly its words.
    """
    units = units.withColumn("octave", F.floor(F.log2("size")))
    fewer = lambda n: F.greatest(F.lit(SPARE).cast("bigint"), F.ceil(n / GROUP))
    counts = units.groupBy("number", "octave").agg(fewer(F.count("*")).alias("groups"))
    widest = counts.agg(F.max("groups")).first()[0] or 0
    now = units.join(counts, ["number", "octave"]).withColumn("place", F.pmod(F.xxhash64(*_KEY), F.col("groups")))
    # Dealt by the whole key: after the join all of one length of a large source may lie together.
    now = now.repartition("number", "octave", "place")
    unit = lambda level: F.struct(*_KEY, "size", "words", _draw(level).alias("draw"))
    settled, level = [], 0
    while widest:
        met = (
            now.groupBy("number", "octave", "groups", "place")
            .agg(F.array_sort(F.collect_list(unit(level))).alias("units"))
            .select(
                "number", "octave", "groups", "place",
                F.aggregate(
                    F.slice("units", F.lit(2), F.size("units")),
                    F.struct(F.get("units", F.lit(0)).alias("open"), _nothing_settled("units").alias("settled")),
                    _meet,
                ).alias("state"),
            )
        )
        met = stored(met.select("number", "octave", "groups", "place", "state.open", "state.settled"))
        settled.append(met.select("number", F.inline("settled")))
        groups = fewer(F.col("groups"))
        now = met.select("number", "octave", groups.alias("groups"), F.pmod("place", groups).alias("place"), "open.*")
        widest, level = (0 if widest <= SPARE else max(SPARE, math.ceil(widest / GROUP))), level + 1
    # A few documents of each octave are open now, at most some dozens in a source.
    last = now.groupBy("number").agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("size", *_KEY, "words", _draw(level).alias("draw"))))).alias("units"),
        F.sum("words").alias("need"),
        F.sum("size").alias("below"),
    )
    closed = F.aggregate("units", F.struct("need", "below", _nothing_settled("units").alias("settled")), _close)
    settled.append(last.select("number", closed.alias("state")).select("number", F.inline("state.settled")))
    columns = ["number", *_KEY, "size", "taken"]
    out = settled[0].select(columns)
    for more in settled[1:]:
        out = out.unionByName(more.select(columns))
    return out


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often a mix takes each document so that every source has its share.

    Returns ``doc_id, source, text_hash, size, source_size, target, copies,
    taken`` for each row of ``docs (doc_id, source, text)``; other columns are
    ignored.  ``size`` counts words and ``taken`` those that the mix takes.
    See ``source_targets`` for ``weights``, ``share`` and ``most``: no document
    is taken more than ``most`` times, rounded up.  A source's words miss its
    target by a fraction of a document.  A null source is a source of its own,
    a null or blank text has no words and is taken as often as its source's
    others at least.  Repeated rows are rounded one by one.
    """
    rows = stored(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count("text").alias("size"))
        .groupBy("doc_id", "source", "text_hash", "size")
        .agg(F.count("*").alias("rows"))
    )
    sizes = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    sources = stored(source_targets(sizes, weights, share, most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate))
    placed = (
        rows.withColumnRenamed("source", "of")
        .join(sources, F.col("of").eqNullSafe(F.col("source")))
        .select("number", "doc_id", "text_hash", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows")).alias("repeat"), "size", "part")
    )
    is_open = (F.col("size") > 0) & (F.col("part") > 0)
    rounded = _rounded(placed.where(is_open).withColumn("words", F.col("part") * F.col("size")).drop("part"))
    plain = placed.where(~is_open).select("number", *_KEY, "size", F.lit(False).alias("taken"))
    copies = F.col("whole") + F.col("taken").cast("bigint")
    return (
        rounded.unionByName(plain)
        .join(sources, "number")
        .select("doc_id", "source", "text_hash", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` (from ``mix_sources``) takes it.

    Rows that share id, source and text count as copies of one.
    """
    of_text, times = free_name(docs, "text_hash"), free_name(docs, "copies")
    wanted = mix.groupBy("doc_id", "source", "text_hash").agg(F.sum("copies").alias(times)).where(F.col(times) > 0)
    wanted = wanted.select(F.struct("doc_id", "source", "text_hash").alias(of_text), times)
    keyed = docs.withColumn(of_text, F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))).dropDuplicates([of_text])
    match = keyed[of_text].eqNullSafe(wanted[of_text])
    again = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(times)))
    return keyed.join(wanted, match).select(*(docs[c] for c in docs.columns), again.alias(free_name(docs, "copy"))).select(docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table mixed with weights 5, 2, 1 to one and a half times its words."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
