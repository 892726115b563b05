"""Nearest-centroid labels and cluster quality scores on any labelled frame.

Distances are Euclidean over the given feature columns.  Scores that only
need per-cluster moments (inertia, Calinski-Harabasz) take one aggregation
pass; Davies-Bouldin takes a second pass for the spread around each mean.
The per-cluster rows are few (one per cluster), so the last arithmetic on
them is done on the driver.

The exact silhouette is in ``operators.silhouettes``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.silhouettes import mean_silhouettes
from cartlens.session import checkpoint_root

FEATURES = ("recency_scaled", "frequency_scaled", "monetary_scaled")

# Four fixed points in scaled (recency, frequency, monetary) space, clusters 0..3,
# giving a reproducible labelling for checking the scores and reports.
FIXED_POINTS = (
    (-0.5, 1.0, 1.0),
    (-0.3, 0.0, 0.2),
    (1.5, -0.5, -0.5),
    (-0.3, -1.0, -1.0),
)


def squared_distance(cols: Sequence[str], point: Sequence[float]) -> Column:
    terms = [(F.col(c) - F.lit(float(p))) * (F.col(c) - F.lit(float(p))) for c, p in zip(cols, point)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest(cols: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Id of the nearest center; ties go to the lower id."""
    d = [squared_distance(cols, c) for c in centers]
    best = F.least(*d) if len(d) > 1 else d[0]
    expr = F.lit(len(centers) - 1)
    for j in range(len(centers) - 2, -1, -1):
        expr = F.when(d[j] == best, F.lit(j)).otherwise(expr)
    return expr.cast("int")


def assign(df: DataFrame, centers: Sequence[Sequence[float]], cols: Sequence[str] = FEATURES, label: str = "cluster") -> DataFrame:
    return df.withColumn(label, nearest(cols, centers))


def cluster_moments(df: DataFrame, cols: Sequence[str], label: str) -> list[dict]:
    """Per non-empty cluster: size, mean vector and summed population variance."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"m{i}"), F.var_pop(c).alias(f"v{i}")]
    rows = df.where(F.col(label).isNotNull()).groupBy(label).agg(*aggs).collect()
    out = []
    for r in rows:
        out.append(
            {
                "label": r[label],
                "n": int(r["n"]),
                "mean": np.array([r[f"m{i}"] for i in range(len(cols))], dtype=float),
                "ss": float(sum((r[f"v{i}"] or 0.0) for i in range(len(cols)))) * int(r["n"]),
            }
        )
    return sorted(out, key=lambda m: m["label"])


def _one_row(df: DataFrame, schema: str, values: tuple) -> DataFrame:
    return df.sparkSession.createDataFrame([values], schema)


def inertia(df: DataFrame, cols: Sequence[str] = FEATURES, label: str = "cluster") -> DataFrame:
    """Sum of squared distances to the own cluster's mean, and the cluster count."""
    m = cluster_moments(df, cols, label)
    return _one_row(df, "inertia double, clusters int", (float(sum(c["ss"] for c in m)), len(m)))


def _require_cluster_count(k: int, n: int) -> None:
    if not (2 <= k <= n - 1):
        raise ValueError(f"scores need 2 <= clusters <= people - 1, got {k} clusters for {n} people")


def calinski_harabasz_value(m: list[dict]) -> float:
    n = sum(c["n"] for c in m)
    k = len(m)
    _require_cluster_count(k, n)
    overall = sum(c["n"] * c["mean"] for c in m) / n
    between = sum(c["n"] * float(np.sum((c["mean"] - overall) ** 2)) for c in m)
    within = sum(c["ss"] for c in m)
    if within == 0:
        return 1.0
    return (between / (k - 1)) / (within / (n - k))


def calinski_harabasz(df: DataFrame, cols: Sequence[str] = FEATURES, label: str = "cluster") -> DataFrame:
    return _one_row(df, "calinski_harabasz double", (calinski_harabasz_value(cluster_moments(df, cols, label)),))


def davies_bouldin_value(df: DataFrame, cols: Sequence[str], label: str, m: list[dict] | None = None) -> float:
    m = m if m is not None else cluster_moments(df, cols, label)
    n = sum(c["n"] for c in m)
    _require_cluster_count(len(m), n)
    spark = df.sparkSession
    centers = spark.createDataFrame(
        [(c["label"], *[float(v) for v in c["mean"]]) for c in m],
        f"{label} int, " + ", ".join(f"c{i} double" for i in range(len(cols))),
    )
    dist = F.sqrt(sum(((F.col(c) - F.col(f"c{i}")) ** 2 for i, c in enumerate(cols)), F.lit(0.0)))
    spread = {
        r[label]: float(r["s"])
        for r in df.join(F.broadcast(centers), label).groupBy(label).agg(F.avg(dist).alias("s")).collect()
    }
    total = 0.0
    for a in m:
        worst = 0.0
        for b in m:
            if a["label"] == b["label"]:
                continue
            sep = float(np.sqrt(np.sum((a["mean"] - b["mean"]) ** 2)))
            r = 0.0 if sep == 0 else (spread[a["label"]] + spread[b["label"]]) / sep
            worst = max(worst, r)
        total += worst
    return total / len(m)


def davies_bouldin(df: DataFrame, cols: Sequence[str] = FEATURES, label: str = "cluster") -> DataFrame:
    return _one_row(df, "davies_bouldin double", (davies_bouldin_value(df, cols, label),))


def adjusted_rand_index_value(df: DataFrame, a: str, b: str) -> float:
    """ARI from the contingency table of two labellings (a few cells)."""
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n")).collect()

    def comb2(x: float) -> float:
        return x * (x - 1) / 2.0

    rows: dict = {}
    cols: dict = {}
    index = 0.0
    n = 0
    for r in cells:
        c = int(r["n"])
        n += c
        index += comb2(float(c))
        rows[r[a]] = rows.get(r[a], 0) + c
        cols[r[b]] = cols.get(r[b], 0) + c
    sum_a = sum(comb2(float(x)) for x in rows.values())
    sum_b = sum(comb2(float(x)) for x in cols.values())
    total = comb2(float(n))
    expected = sum_a * sum_b / total if total else 0.0
    denominator = (sum_a + sum_b) / 2.0 - expected
    if denominator == 0:
        return 1.0
    return (index - expected) / denominator


def adjusted_rand_index(df: DataFrame, a: str, b: str) -> DataFrame:
    return _one_row(df, "adjusted_rand_index double", (adjusted_rand_index_value(df, a, b),))


# ---------------------------------------------------------------- silhouette

def silhouettes(
    df: DataFrame,
    id_col: str,
    labels: Sequence[str],
    cols: Sequence[str] = FEATURES,
    block_rows: int | None = None,
) -> dict[str, float]:
    """Exact mean silhouette of several labellings of the same people at once.

    Labels must be small non-negative integers (cluster ids).  Distances to far
    cells of people are interpolated with a relative error below 1e-10.
    """
    checkpoint_root(df.sparkSession)
    names = [f"label_{i}" for i in range(len(labels))]
    places = (
        df.groupBy(*[F.col(c).cast("double").alias(c) for c in cols], *[F.col(l).cast("int").alias(name) for l, name in zip(labels, names)])
        .agg(F.count(id_col).alias("people"))
        .checkpoint(eager=True)
    )
    counted = F.inline(F.array(*[F.struct(F.lit(name).alias("label"), F.col(name).alias("j"), "people") for name in names]))
    sizes: dict[str, dict[int, int]] = {name: {} for name in names}
    n_places = 0
    for r in places.select(counted).groupBy("label", "j").agg(F.sum("people").alias("n"), F.count("*").alias("places")).collect():
        sizes[r["label"]][r["j"]] = r["n"]
        n_places += r["places"] if r["label"] == names[0] else 0
    for own in sizes.values():
        _require_cluster_count(len(own), sum(own.values()))
    table = {name: np.array([own.get(j, 0) for j in range(max(own) + 1)]) for name, own in sizes.items()}
    means = mean_silhouettes(places, list(cols), table, n_places, block_rows)
    return {l: means[name] for l, name in zip(labels, names)}


def silhouette(df: DataFrame, id_col: str, cols: Sequence[str] = FEATURES, label: str = "cluster") -> DataFrame:
    return _one_row(df, "silhouette double", (silhouettes(df, id_col, [label], cols)[label],))


# ------------------------------------------------------- several labellings

def moments_many(df: DataFrame, labels: Sequence[str], cols: Sequence[str] = FEATURES) -> dict[str, list[dict]]:
    """``cluster_moments`` of several label columns in one aggregation pass."""
    long = df.select(
        *cols,
        F.inline(F.array(*[F.struct(F.lit(i).alias("_li"), F.col(l).cast("int").alias("_c")) for i, l in enumerate(labels)])),
    )
    per_label: dict[str, list[dict]] = {l: [] for l in labels}
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"m{i}"), F.var_pop(c).alias(f"v{i}")]
    for r in long.where(F.col("_c").isNotNull()).groupBy("_li", "_c").agg(*aggs).collect():
        per_label[labels[r["_li"]]].append(
            {
                "label": r["_c"],
                "n": int(r["n"]),
                "mean": np.array([r[f"m{i}"] for i in range(len(cols))], dtype=float),
                "ss": float(sum((r[f"v{i}"] or 0.0) for i in range(len(cols)))) * int(r["n"]),
            }
        )
    return {l: sorted(m, key=lambda x: x["label"]) for l, m in per_label.items()}


def davies_bouldin_many(df: DataFrame, moments: dict[str, list[dict]], cols: Sequence[str] = FEATURES) -> dict[str, float]:
    """Davies-Bouldin of several labellings; one pass for all spreads."""
    labels = list(moments)
    spark = df.sparkSession
    rows = [(i, m["label"], *[float(v) for v in m["mean"]]) for i, l in enumerate(labels) for m in moments[l]]
    centers = spark.createDataFrame(rows, "_li int, _c int, " + ", ".join(f"c{i} double" for i in range(len(cols))))
    long = df.select(
        *cols,
        F.inline(F.array(*[F.struct(F.lit(i).alias("_li"), F.col(l).cast("int").alias("_c")) for i, l in enumerate(labels)])),
    )
    dist = F.sqrt(sum(((F.col(c) - F.col(f"c{i}")) ** 2 for i, c in enumerate(cols)), F.lit(0.0)))
    spreads = {
        (r["_li"], r["_c"]): float(r["s"])
        for r in long.join(F.broadcast(centers), ["_li", "_c"]).groupBy("_li", "_c").agg(F.avg(dist).alias("s")).collect()
    }
    out = {}
    for i, l in enumerate(labels):
        m = moments[l]
        _require_cluster_count(len(m), sum(c["n"] for c in m))
        total = 0.0
        for a in m:
            worst = 0.0
            for b in m:
                if a["label"] == b["label"]:
                    continue
                sep = float(np.sqrt(np.sum((a["mean"] - b["mean"]) ** 2)))
                r = 0.0 if sep == 0 else (spreads[(i, a["label"])] + spreads[(i, b["label"])]) / sep
                worst = max(worst, r)
            total += worst
        out[l] = total / len(m)
    return out


def score_labellings(
    df: DataFrame,
    id_col: str,
    labels: Sequence[str],
    cols: Sequence[str] = FEATURES,
    silhouette_sample: int | None = None,
) -> dict[str, dict]:
    """Inertia, silhouette, Calinski-Harabasz and Davies-Bouldin per labelling.

    The silhouette covers everyone unless ``silhouette_sample`` is set:
    then each labelling is scored on a uniform sample of at most that many
    people against everyone, a linear pass for very large inputs.
    """
    labels = list(labels)
    moments = moments_many(df, labels, cols)
    dbs = davies_bouldin_many(df, moments, cols)
    if silhouette_sample is None:
        sils = silhouettes(df, id_col, labels, cols)
    else:
        from cartlens.operators.approx import sample_silhouette

        sils = {
            l: sample_silhouette(df.withColumnRenamed(l, "_label"), id_col, "_label", cols, silhouette_sample).first()["silhouette"]
            for l in labels
        }
    return {
        l: {
            "inertia": float(sum(c["ss"] for c in moments[l])),
            "silhouette_score": sils[l],
            "calinski_harabasz_score": calinski_harabasz_value(moments[l]),
            "davies_bouldin_score": dbs[l],
        }
        for l in labels
    }
