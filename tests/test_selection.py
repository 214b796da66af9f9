"""Exact quantiles against sorting everything."""

import numpy as np
import pytest

from walletscope.operators.selection import exact_quantiles


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.75, 1.0])
def test_quantiles_equal_sorting(spark, fraction):
    draw = np.random.default_rng(1)
    columns = {
        "heavy tail": np.exp(draw.normal(size=4001) * 12) * draw.choice([-1, 1], 4001),
        "mostly one value": np.where(draw.random(3000) < 0.9, 7.0, draw.normal(size=3000)),
        "two values": np.array([1.0] * 1000 + [2.0] * 1000),
        "few": np.array([3.0, 1.0]),
        "infinite": np.array([np.inf] * 300 + [-np.inf] * 200 + [0.0] * 50),
    }
    rows = [(k, float(v)) for k, vs in columns.items() for v in vs] + [("few", None), ("few", float("nan")), ("none", None)]
    frame = spark.createDataFrame(rows, "key string, v double")
    got = exact_quantiles(frame, fraction, sorted_rows=100)
    assert exact_quantiles(frame, fraction) == pytest.approx(got, rel=1e-12)
    assert set(got) == set(columns)
    for key, vs in columns.items():
        vs, at = np.sort(vs), fraction * (len(vs) - 1)
        a, b = vs[int(np.floor(at))], vs[int(np.ceil(at))]
        assert got[key] == (a if a == b else (1 - at % 1) * a + at % 1 * b), key


def test_no_values_give_no_quantile(spark):
    assert exact_quantiles(spark.createDataFrame([], "key string, v double"), 0.5) == {}
