"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when their sets of word shingles overlap by at least
a given share (Jaccard similarity).  Candidates come from hash tables whose
keys combine one entry of a first collection of MinHash tuples with one of a
second: ``m`` tuples on either side make ``m * m`` tables, so the number of
MinHashes is about the square root of what separate tables would need.
Every candidate is confirmed on the full sets.

Documents with the same set are handled as one.  Within a bucket of a table
members are first compared with one of them at a time, so a large group of
copies costs one comparison per member.  What is then still apart in a bucket
is settled by an exact join on the rarest shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components
from cartlens.llm.tables import stored
from cartlens.llm.words import Words, blocks, fold, mix, windows

SHINGLE_WORDS = 5
#: MinHashes in each tuple; a table key holds two tuples.
TUPLE = 3
#: Chance that two documents exactly at the threshold meet in no table.
MISS = 2e-4
#: Sets with a common shingle that are compared in one piece.
BLOCK = 1000
#: Bits of a set's signature, in 64-bit numbers.
SIGNATURE = 16


def tuples_per_side(min_percent: int) -> int:
    """Tuples on each side for which a pair at the threshold meets with probability ``1 - MISS``."""
    return math.ceil(math.log(MISS / 2) / math.log(1 - (min_percent / 100) ** TUPLE))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending.

    A text of fewer words than a shingle has one: its whole word sequence.
    """
    words = Words(data, offsets)
    hashes = words.hashes(fold_case=True)
    shingles = windows(hashes, SHINGLE_WORDS)
    for first, count in zip(words.first.tolist(), words.counts.tolist()):
        if count >= SHINGLE_WORDS:
            yield np.unique(shingles[first : first + count - SHINGLE_WORDS + 1])
        else:
            yield fold([hashes[first + k : first + k + 1] for k in range(count)]) if count else hashes[:0]


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _signature(shingles: np.ndarray) -> np.ndarray:
    """For each of 1,024 classes of shingles whether the set holds an odd number of them.

    Two signatures differ in at most as many bits as there are shingles that
    only one of the sets has.
    """
    odd = np.bincount((shingles & np.uint64(64 * SIGNATURE - 1)).astype(np.int64), minlength=64 * SIGNATURE) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_overlap(x: Column, y: Column, min_percent: int) -> Column:
    """False only where two sets ``(n_shingles, signature)`` differ in too many shingles to overlap enough."""
    bits = [F.bit_count(F.get(x["signature"], F.lit(i)).bitwiseXOR(F.get(y["signature"], F.lit(i)))) for i in range(SIGNATURE)]
    return sum(bits[1:], bits[0]) * (100 + min_percent) <= (x["n_shingles"] + y["n_shingles"]) * (100 - min_percent)


def _sketches(batches: Iterator[pa.RecordBatch], side: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 63, 2 * side * TUPLE, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    masks = random.integers(0, 1 << 63, 2 * side * TUPLE, np.uint64)[:, None]
    for batch in batches:
        for low, high, data, offsets in blocks(batch.column(1)):
            sizes, ids, tuples, signatures = [], [], [], []
            for shingles in shingle_sets(data, offsets):
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
                signatures.append(_signature(shingles) if len(shingles) else None)
                if len(shingles):
                    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
                    for at in range(0, len(shingles), 4096):
                        np.minimum(least, ((shingles[at : at + 4096] ^ masks) * factors).min(axis=1), out=least)
                    tuples.append(fold(list(least.reshape(-1, TUPLE).T)).view(np.int64))
                else:
                    tuples.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[low:high], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                    pa.array(tuples, pa.list_(pa.int64())), pa.array(signatures, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_id", "tuples", "signature"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in blocks(batch.column(1)):
            wanted = batch.column(0)[low:high].to_pylist()
            found = [(i, s.view(np.int64)) for i, s in zip(wanted, shingle_sets(data, offsets)) if len(s) and _set_id(s) == i]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in found], pa.int64()), pa.array([s for _, s in found], pa.list_(pa.int64()))],
                ["set_id", "shingles"],
            )


def _table_members(sets: DataFrame, side: int) -> DataFrame:
    """``(bucket, set_id, n_shingles, weight)``: each set in the tables where it may meet another.

    A table can only bring two sets together if they share both halves of its
    key, so keys are built from tuples that some other set has too.  The
    weight tells how central a set is: how many others share its tuples.
    """
    halves = sets.select("set_id", "n_shingles", F.posexplode("tuples").alias("slot", "value"))
    common = halves.groupBy("slot", "value").agg(F.count("*").alias("n")).where("n > 1")
    matched = (
        halves.join(common, ["slot", "value"])
        .groupBy("set_id", "n_shingles")
        .agg(F.collect_list(F.struct("slot", "value")).alias("own"), F.sum("n").alias("weight"))
    )
    first, second = F.filter("own", lambda x: x["slot"] < side), F.filter("own", lambda x: x["slot"] >= side)
    keys = F.flatten(F.transform(first, lambda a: F.transform(second, lambda b: F.xxhash64(a, b))))
    return matched.select(F.explode(keys).alias("bucket"), "set_id", "n_shingles", "weight")


def _confirmed(pairs: DataFrame, sets: DataFrame, shingles: DataFrame, min_percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose full sets overlap enough.

    Most others are told by their signatures, so that full sets are read and
    moved only for pairs that are probably linked.
    """
    of = lambda name: sets.select(F.col("set_id").alias(name), F.struct("n_shingles", "signature").alias(f"of_{name}"))
    likely = pairs.join(of("a"), "a").join(of("b"), "b").where(_may_overlap(F.col("of_a"), F.col("of_b"), min_percent))
    likely = stored(likely.select("a", "b"))
    wanted = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    needed = shingles.join(wanted, "set_id", "left_semi")
    joined = likely.join(needed.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        needed.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    both = F.size(F.array_intersect("of_a", "of_b"))
    return joined.where(100 * both >= min_percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def _with_centres(candidates: DataFrame, min_percent: int) -> DataFrame:
    """``(set_id, centre, top)``: each candidate ``(set_id, n_shingles, rank)`` beside its bucket's highest-ranked one."""
    centres = candidates.groupBy("bucket").agg(
        F.max_by("set_id", "rank").alias("centre"), F.max_by("n_shingles", "rank").alias("n_centre"), F.max("rank").alias("top"), F.count("*").alias("n")
    )
    # Sets of too different sizes cannot overlap enough.
    close = F.least("n_shingles", "n_centre") * 100 >= F.greatest("n_shingles", "n_centre") * min_percent
    return candidates.select("bucket", "set_id", "n_shingles").join(centres.where("n > 1"), "bucket").where(close & (F.col("set_id") != F.col("centre"))).select("set_id", "centre", "top")


def _pairs(meetings: DataFrame) -> DataFrame:
    """``(a, b)`` for each set and centre that meet."""
    return meetings.select(F.least("set_id", "centre").alias("a"), F.greatest("set_id", "centre").alias("b")).distinct()


def _component_samples(members: DataFrame, turn: int) -> DataFrame:
    """For each bucket one member of each component that it holds, chosen at random, another one each turn."""
    chance = F.xxhash64("set_id", "bucket", F.lit(turn))
    return members.groupBy("bucket", "component").agg(
        F.max_by("set_id", chance).alias("set_id"), F.max_by("n_shingles", chance).alias("n_shingles"), F.max(chance).alias("rank")
    )


def _unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets that hold sets of several components, with their ``component`` now.

    Sets that meet in many tables leave many buckets with the same members, of which one is enough.
    """
    placed = members.drop("component", "n").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "set_id"))
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("members")
    )
    once = mixed.where("low < high").groupBy("low", "high", "n", "members").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    return placed.join(once, "bucket").select("bucket", "set_id", "n_shingles", "component", "n")


def _rarest_shingles(sets: DataFrame, shingles: DataFrame, min_percent: int) -> DataFrame:
    """``sets`` with each of the rarest shingles that another set has too, and its ``place`` from the rarest on.

    Two sets that overlap enough have one of these in common: all the others
    are too few for the overlap.
    """
    each = sets.join(shingles, "set_id").select("set_id", "n_shingles", "component", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    own = (
        each.join(shared, "shingle")
        .groupBy("set_id", "n_shingles", "component")
        .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("own"))
        .withColumn("alone", F.col("n_shingles") - F.size("own"))
    )
    wanted = F.floor(F.col("n_shingles") * (100 - min_percent) / 100) + 1 - F.col("alone")
    rarest = own.select("set_id", "n_shingles", "component", "alone", F.posexplode(F.slice("own", F.lit(1), F.greatest(wanted, F.lit(0)).cast("int"))))
    return rarest.select("set_id", "n_shingles", "component", F.col("col.shingle").alias("shingle"), (F.col("alone") + F.col("pos")).alias("place"))


def _pairs_across(apart: DataFrame, sets: DataFrame, shingles: DataFrame, min_percent: int) -> DataFrame:
    """All pairs ``(a, b)`` of different components that may overlap enough.

    Sets with a common rare shingle meet in blocks, so that no task gets all
    of a large group.  Those of its largest component are not compared with
    each other.
    """
    rare = stored(_rarest_shingles(apart, shingles, min_percent).join(sets.select("set_id", "signature"), "set_id"))
    groups = (
        rare.groupBy("shingle", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"), F.max("n").alias("n_largest"), F.max_by("component", F.struct("n", "component")).alias("largest"))
        .where("n > n_largest")
        .select("shingle", "largest", F.ceil((F.col("n") - F.col("n_largest")) / BLOCK).alias("rows"), F.ceil(F.col("n") / BLOCK).alias("columns"))
    )
    placed = rare.join(groups, "shingle").withColumn("side", F.struct("set_id", "n_shingles", "component", "place", "signature"))
    chance = F.xxhash64("set_id")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    first = placed.where("component <> largest").select("shingle", F.pmod(chance, "rows").alias("row"), every("columns").alias("column"), F.col("side").alias("x"))
    second = placed.select("shingle", every("rows").alias("row"), F.pmod(chance, "columns").alias("column"), F.col("side").alias("y"), "largest")
    # What two sets can have in common from their places on must suffice.
    most = F.least(F.col("x.n_shingles") - F.col("x.place"), F.col("y.n_shingles") - F.col("y.place"))
    enough = most * (100 + min_percent) >= (F.col("x.n_shingles") + F.col("y.n_shingles")) * min_percent
    once = (F.col("y.component") == F.col("largest")) | (F.col("x.set_id") < F.col("y.set_id"))
    return (
        first.join(second, ["shingle", "row", "column"])
        .where((F.col("x.component") != F.col("y.component")) & once & enough & _may_overlap(F.col("x"), F.col("y"), min_percent))
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
        .distinct()
    )


def _connected(members: DataFrame, sets: DataFrame, shingles: DataFrame, min_percent: int) -> DataFrame:
    """Components ``(node, component)`` of the sets that overlap enough.

    First each set is compared with the most central one that it meets in any
    bucket, which settles groups of copies of one text, however large.  Then
    buckets that still hold several components compare members of them, each
    time with another choice, until a comparison links nothing more.  What is
    still apart then is joined exactly, unless it has been compared already:
    two sets alone in a bucket.
    """
    central = F.shiftleft("weight", 20) + F.pmod("set_id", F.lit(1 << 20))
    met = _with_centres(members.withColumn("rank", central), min_percent)
    nearest = met.groupBy("set_id").agg(F.max_by("centre", F.struct("top", "centre")).alias("centre"))
    links = stored(_confirmed(_pairs(nearest), sets, shingles, min_percent))
    labels = connected_components(links)
    members = stored(_unsettled(members, labels))
    turn = 0
    while True:
        across = _pairs(_with_centres(_component_samples(members, turn), min_percent))
        found = stored(_confirmed(across, sets, shingles, min_percent))
        if found.isEmpty():
            break
        links = links.unionByName(found)
        labels = connected_components(links)
        members = stored(_unsettled(members, labels))
        turn += 1
    apart = stored(members.where("n > 2").select("set_id", "n_shingles", "component").distinct())
    found = stored(_confirmed(_pairs_across(apart, sets, shingles, min_percent), sets, shingles, min_percent))
    return labels if found.isEmpty() else connected_components(links.unionByName(found))


def near_duplicates(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    Returns ``doc_id, n_shingles, component_id, kept`` for each row of
    ``docs (doc_id, text)``; other columns are ignored.  Shingles are five
    words of the text with A-Z in lower case.  ``component_id`` is the
    smallest ``doc_id`` that links lead to, and ``kept`` marks its row.  A
    null, empty or blank text has no shingles and is linked with nothing; a
    null ``doc_id`` counts as no id: it never names a group that has another
    one.  Repeated rows are in one group and all marked alike.
    """
    side = tuples_per_side(min_percent)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = stored(
        texts.mapInArrow(partial(_sketches, side=side), "doc_id bigint, n_shingles bigint, set_id bigint, tuples array<bigint>, signature array<bigint>")
    )
    sets = stored(
        rows.where("set_id is not null")
        .groupBy("set_id", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"), F.any_value("tuples").alias("tuples"), F.any_value("signature").alias("signature"))
    )
    members = stored(_table_members(sets, side))
    wanted = members.select("set_id").distinct().join(sets, "set_id").select(F.col("first_id").alias("doc_id"), "set_id")
    shingles = stored(
        texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["doc_id"]))
        .select("set_id", "text")
        .mapInArrow(_full_sets, "set_id bigint, shingles array<bigint>")
        .dropDuplicates(["set_id"])
    )
    labels = _connected(members, sets, shingles, min_percent)
    grouped = sets.select("set_id", "first_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = grouped.join(smallest, "component").select("set_id", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return rows.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table at 85 percent overlap."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), min_percent=85)
