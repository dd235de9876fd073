"""Test that cumulative medians are exact, whether computed from collected values or from counts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from haulcast.operators import medians


@pytest.mark.parametrize("gathered", [0, 20, 10_000])
def test_cumulative_medians_match_pandas(spark, monkeypatch, gathered):
    monkeypatch.setattr(medians, "GATHERED_VALUES", gathered)
    values = np.random.default_rng(4).normal(size=1000)
    cutoffs = [0, 1, 2, 501, 1000]
    columns = {
        "smooth": values,
        "tied": values.round(),
        "narrow": 1e-12 * values - 90,
        "far": np.sign(values) * 1e300,
    }
    pdf = pd.DataFrame(
        columns | {"gaps": np.where(values > 0, values, np.nan), "none": np.nan}
    )
    df = spark.createDataFrame(
        pa.Table.from_pandas(pdf.assign(day=range(1000)))
    ).repartition(3)
    expected = [
        pdf[:cutoff].median().replace({np.nan: None}).to_dict() for cutoff in cutoffs
    ]
    assert medians.compute_cumulative_medians(df, list(pdf), "day", cutoffs) == expected
