"""Test that rank-based statistics are exact however values are partitioned, without needing a row per value."""

import numpy as np
import pandas as pd
import pytest

from haulcast.operators import quantiles
from tests.support import as_arrow


@pytest.fixture
def numbers():
    rng = np.random.default_rng(4)
    signal, noise = rng.normal(size=(2, 3000))
    columns = {
        "smooth": signal,
        "tied": (signal + noise).round(1),
        "mostly_zero": noise * (noise > 1),
    }
    return pd.DataFrame(columns).mask(rng.random((3000, 3)) < [0.1, 0.3, 0])


@pytest.fixture
def doubles(spark, numbers):
    return spark.createDataFrame(as_arrow(numbers)).repartition(5)


def plan_uses_posexplode(df, capsys):
    df.explain()
    return "posexplode" in capsys.readouterr().out


@pytest.mark.parametrize("limit", [5, quantiles.GROUP_LIMIT])
def test_global_quantiles_match_builtin_percentile_without_using_it(
    doubles, monkeypatch, capsys, limit
):
    monkeypatch.setattr(quantiles, "GROUP_LIMIT", limit)
    df = doubles.selectExpr("*", "1000 + smooth / 100 AS crowded")
    aggs = {
        f"{name}_{p}": quantiles.Quantile(name, p / 100)
        for name in df.columns
        for p in (0, 33, 50, 99)
    }
    actual_df = quantiles.summarise(df, loads="count(*)", **aggs)
    actual_df.explain()
    assert "percentile" not in capsys.readouterr().out
    expected_df = df.selectExpr(
        "count(*)",
        *(f"percentile({name} + 0D, {level}D)" for name, level in aggs.values()),
    )
    assert actual_df.collect() == expected_df.collect()
