"""Near-duplicate vectors by an exact range join in metric space.

On unit vectors a cosine threshold is a distance.  Pivot vectors divide each
label's vectors into cells, every vector at home in the cell of its nearest
pivot.  If two vectors are within reach ``r`` of each other, the triangle
inequality puts either at most ``2 r`` farther from the other's pivot than
from its own, so each vector is copied to the cells for which that holds and
every cell finds all partners of its home vectors by itself.  Large cells are
compared in square blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components
from cartlens.llm.tables import stored

#: Vectors for each pivot, and on either side of a block.
CELL = 2000
#: Pivots at most; beyond, cells grow instead and take more blocks.
PIVOTS = 4096

_CELLS = "kind string, pivot bigint, at_home boolean, vector_key bigint, copies bigint, embedding array<double>"


def _cells(batches: Iterator[pa.RecordBatch], pivots: dict[str, np.ndarray], reach: float) -> Iterator[pa.RecordBatch]:
    """Each unit vector in its home cell and in those that it may have partners in."""
    for batch in batches:
        kinds = np.array(batch.column(0).to_pylist(), dtype=object)
        for kind in dict.fromkeys(kinds.tolist()):
            rows = np.flatnonzero(kinds == kind)
            own = batch.take(pa.array(rows))
            x = own.column(3).flatten().to_numpy().reshape(len(rows), -1).astype(float)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            centres = pivots.get(kind, x[:1])
            away = np.sqrt(np.maximum(2 - 2 * x @ centres.T, 0))
            nearest = away.argmin(axis=1)
            vector, cell = np.nonzero(away <= away.min(axis=1, keepdims=True) + 2 * reach)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([kind] * len(vector), pa.string()),
                    pa.array(cell, pa.int64()),
                    pa.array(nearest[vector] == cell),
                    own.column(1).take(pa.array(vector)),
                    own.column(2).take(pa.array(vector)),
                    pa.array(list(x[vector]), pa.list_(pa.float64())),
                ],
                ["kind", "pivot", "at_home", "vector_key", "copies", "embedding"],
            )


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _compared(block: pa.Table, min_cosine: float) -> pa.Table:
    """Partners of a block's home vectors among its others: their number, and links that connect what they connect."""
    side = block.column("as_home").to_numpy()
    home, others = block.filter(pa.array(side)), block.filter(pa.array(~side))
    keys, other_keys = home.column("vector_key").to_numpy(), others.column("vector_key").to_numpy()
    if not len(keys) or not len(other_keys):
        return pa.table({"vector_key": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "linked": pa.array([], pa.int64())})
    near = (_matrix(home) @ _matrix(others).T >= min_cosine) & (keys[:, None] != other_keys)
    n = near @ others.column("copies").to_numpy()
    # The smallest key that links inside this block lead to, passed on until nothing changes.
    row, column = np.nonzero(near)
    all_keys, place = np.unique(np.concatenate([keys[row], other_keys[column]]), return_inverse=True)
    a, b = place[: len(row)], place[len(row) :]
    least = np.arange(len(all_keys))
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        if (least == before).all():
            break
    found = n > 0
    return pa.table(
        {
            "vector_key": np.concatenate([keys[found], all_keys]),
            "n": np.concatenate([n[found], np.zeros(len(all_keys), np.int64)]),
            "linked": np.concatenate([keys[found], all_keys[least]]),
        }
    )


def embedding_duplicates(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least ``min_cosine``.

    Returns ``vec_id, n_links, component_id, kept`` for each row of ``vectors
    (vec_id, embedding, label)``: the rows linked with it directly, the
    smallest ``vec_id`` that links lead to, and whether that is its own.  A
    vector without a label, or that is null, empty, zero or holds a null or
    non-finite component, is linked with nothing, and so are vectors of
    different lengths.  Equal vectors are linked and handled as one.
    """
    spark = vectors.sparkSession
    usable = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
        & F.exists("embedding", lambda x: x != 0)
    )
    kind = F.concat_ws(":", F.col("label").cast("string"), F.size("embedding").cast("string"))
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.when(usable, kind).alias("kind"),
        F.when(usable, F.xxhash64("label", "embedding")).alias("vector_key"),
        F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"),
    )
    distinct = stored(
        rows.where("vector_key is not null")
        .groupBy("vector_key", "kind")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.any_value("embedding").alias("embedding"))
    )
    size = max(CELL, distinct.count() // PIVOTS)
    crowded = distinct.groupBy("kind").count().where(F.col("count") > size).select("kind")
    chosen = distinct.join(F.broadcast(crowded), "kind").where(F.pmod("vector_key", F.lit(size)) == 0)
    pivots: dict[str, list] = {}
    for name, vector in chosen.select("kind", "embedding").orderBy("vector_key").limit(2 * PIVOTS).collect():
        pivots.setdefault(name, []).append(np.array(vector) / np.linalg.norm(vector))
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-6
    cells = stored(
        distinct.select("kind", "vector_key", "copies", "embedding").mapInArrow(
            partial(_cells, pivots={k: np.array(v) for k, v in pivots.items()}, reach=reach), _CELLS
        )
    )
    sizes = cells.groupBy("kind", "pivot").agg(
        F.ceil(F.count_if("at_home") / CELL).alias("home_blocks"), F.ceil(F.count("*") / CELL).alias("blocks")
    )
    placed = cells.join(sizes, ["kind", "pivot"])
    block = lambda n: F.pmod("vector_key", n)
    # Home vectors meet every block of the cell, and the cell's vectors every block of home vectors.
    columns = ["kind", "pivot", "row", "column", "as_home", "vector_key", "copies", "embedding"]
    as_home = placed.where("at_home").select(
        "*", F.lit(True).alias("as_home"), block(F.col("home_blocks")).alias("row"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("column")
    )
    as_other = placed.where("home_blocks > 0").select(
        "*", F.lit(False).alias("as_home"), block(F.col("blocks")).alias("column"), F.explode(F.sequence(F.lit(0), F.col("home_blocks") - 1)).alias("row")
    )

    def compared(block: pa.Table) -> pa.Table:
        return _compared(block, min_cosine)

    found = stored(
        as_home.select(columns)
        .unionByName(as_other.select(columns))
        .groupBy("kind", "pivot", "row", "column")
        .applyInArrow(compared, "vector_key bigint, n bigint, linked bigint")
    )
    partners = found.groupBy("vector_key").agg(F.sum("n").alias("partners"))
    links = found.where("vector_key <> linked").select(F.col("vector_key").alias("a"), F.col("linked").alias("b"))
    labels = connected_components(links).withColumnRenamed("node", "vector_key")
    grouped = distinct.select("vector_key", "copies", "first_id").join(labels, "vector_key", "left").join(partners, "vector_key", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "vector_key"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_vector = grouped.join(smallest, "component").select(
        "vector_key", "component_id", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("embedding").join(of_vector, "vector_key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return embedding_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
