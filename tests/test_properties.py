"""Property checks against NumPy on generated inputs."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartlens.functions.quantiles import exact_quantiles
from cartlens.operators import clustering

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300),
    p=st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 0.99, 1.0]),
)
def test_exact_quantile_equals_numpy(spark, values, p):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = exact_quantiles(df, "v", [p]).first()["value"]
    assert got == pytest.approx(float(np.quantile(np.array(values, dtype=float), p)), abs=1e-9)


def _ari_numpy(a, b):
    from math import comb

    n = len(a)
    cells: dict = {}
    for x, y in zip(a, b):
        cells[(x, y)] = cells.get((x, y), 0) + 1
    rows: dict = {}
    cols: dict = {}
    for (x, y), c in cells.items():
        rows[x] = rows.get(x, 0) + c
        cols[y] = cols.get(y, 0) + c
    index = sum(comb(c, 2) for c in cells.values())
    sa = sum(comb(c, 2) for c in rows.values())
    sb = sum(comb(c, 2) for c in cols.values())
    expected = sa * sb / comb(n, 2) if n > 1 else 0.0
    denom = (sa + sb) / 2 - expected
    return 1.0 if denom == 0 else (index - expected) / denom


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4)), min_size=2, max_size=200))
def test_ari_matches_definition_and_is_symmetric(spark, pairs):
    df = spark.createDataFrame([(a, b, (b + 2) % 5) for a, b in pairs], "a int, b int, renamed int")
    a = [x for x, _ in pairs]
    b = [y for _, y in pairs]
    want = _ari_numpy(a, b)
    assert clustering.adjusted_rand_index_value(df, "a", "b") == pytest.approx(want, abs=1e-9)
    assert clustering.adjusted_rand_index_value(df, "b", "a") == pytest.approx(want, abs=1e-9)
    assert clustering.adjusted_rand_index_value(df, "a", "renamed") == pytest.approx(want, abs=1e-9)
