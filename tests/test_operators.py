"""Test the generic operators against NumPy and pandas on both their small-data and large-data paths."""

from contextlib import nullcontext

import numpy as np
import pandas as pd
import pytest

from haulcast.operators import matrices
from haulcast.operators.joins import Lookup, equi_join
from haulcast.operators.nearest import find_nearest_points
from haulcast.operators.ordering import with_running_totals, with_row_numbers
from haulcast.operators.pairing import compute_pair_error_sums
from haulcast.operators.quantiles import Quantile, median, summarise
from haulcast.runtime import create_local_df
from tests.brute_force import great_circle_miles
from tests.support import as_arrow, as_if_huge, assert_same_rows

QUANTILES = {"least": 0.0, "lower": 0.25, "middle": 0.5, "tail": 0.99, "greatest": 1.0}


@pytest.fixture(params=["small", "huge"])
def any_size(request, spark):
    with as_if_huge(spark) if request.param == "huge" else nullcontext():
        yield


@pytest.fixture
def random():
    return np.random.default_rng(3)


@pytest.fixture
def table(spark):
    return lambda pdf: spark.createDataFrame(as_arrow(pdf))


@pytest.fixture
def awkward_numbers(random):
    """Return distributions that are pathological for equal-width bucketing, logarithmic bucketing, or both."""
    return pd.DataFrame(
        {
            "smooth": random.normal(0, 5, 400),
            "tied": random.choice([-0.0, 0.0, 47500.0, 47500.0, 3.0], 400),
            "neighbouring_doubles": 1e9 + random.integers(0, 50, 400) * np.spacing(1e9),
            "nested_clusters": 7
            + random.random(400) * 10.0 ** -random.integers(3, 15, 400),
            "all_magnitudes": random.choice([-1, 1], 400)
            * 10.0 ** random.uniform(-300, 300, 400),
            "two_halves": np.repeat([1.0, 1e6], 200),
            "single": [5.0, *[np.nan] * 399],
            "absent": np.nan,
        }
    )


def test_global_quantiles_are_exact(table, awkward_numbers, any_size):
    aggs = {
        f"{column}_{name}": Quantile(column, p)
        for column in awkward_numbers
        for name, p in QUANTILES.items()
    }
    actual = np.array(summarise(table(awkward_numbers), **aggs).first(), float)
    np.testing.assert_allclose(
        actual, awkward_numbers.quantile(list(QUANTILES.values())).unstack(), rtol=4e-16
    )


def test_grouped_quantiles_are_exact(table, awkward_numbers, any_size):
    pdf = awkward_numbers.melt(var_name="kind", value_name="x").replace(
        {"kind": {"smooth": None}}
    )
    actual_df = summarise(
        table(pdf),
        ["kind"],
        **{name: Quantile("x", level) for name, level in QUANTILES.items()},
    )
    groups = pdf.groupby("kind", dropna=False).x
    expected = pd.DataFrame(
        {name: groups.quantile(level) for name, level in QUANTILES.items()}
    ).reset_index()
    assert_same_rows(actual_df, expected, tolerance=1e-13)


def test_quantile_of_empty_input_is_null(spark):
    assert summarise(
        create_local_df(spark, [], "x double"), n="count(*)", middle=median("x")
    ).collect() == [(0, None)]


@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [("left", False), ("inner", True), ("semi", True), ("anti", False)],
)
def test_salted_lookup_matches_unsalted_join(spark, table, random, how, nulls_match):
    keys = random.choice(
        ["hot"] * 30 + [None] * 30 + ["unlisted"] * 30 + [f"k{n}" for n in range(20)],
        500,
    )
    df = table(pd.DataFrame({"key": keys, "line": range(500)}))
    lookup_df = table(
        pd.DataFrame(
            {"key": ["hot", "hot", None, "k1", "k2", "unused"], "amount": range(6)}
        )
    )
    with as_if_huge(spark):
        joined = Lookup.of(lookup_df).join(df, ["key"], how, nulls_match).toArrow()
    assert_same_rows(joined, equi_join(df, lookup_df, ["key"], how, nulls_match))


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 4000, numPartitions=40).selectExpr(
        "if(id % 10 = 0, id, -1) AS key"
    )
    with as_if_huge(spark):
        joined_df = Lookup.of(spark.range(-1, 4000).toDF("key")).join(
            skewed_df, ["key"]
        )
        partition_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 2000


@pytest.mark.parametrize(
    ("row_key", "table_key"),
    [
        ("int(id % 2)", "id"),
        ("id % 2", "int(id)"),
        ("-double(id % 2)", "double(-id)"),
        ("repeat(string(id % 2), 2500)", "repeat(string(id), 2500)"),
    ],
)
def test_salted_lookup_matches_equal_join_keys_regardless_of_representation(
    spark, row_key, table_key
):
    df = spark.range(0, 200, numPartitions=5).selectExpr(f"{row_key} AS key")
    with as_if_huge(spark):
        assert (
            Lookup.of(spark.range(2).selectExpr(f"{table_key} AS key"))
            .join(df, ["key"], "inner")
            .count()
            == 200
        )


def test_row_numbers_follow_sort_order_across_partitions(table, random, any_size):
    pdf = pd.DataFrame({"stamp": random.choice(10**12, 300, replace=False) - 10**6})
    numbered_df, row_count = with_row_numbers(table(pdf), ["stamp"])
    assert row_count == 300
    assert_same_rows(numbered_df, pdf.assign(position=pdf.stamp.rank().astype(int)))


def test_running_totals_carry_over_between_partitions(table, random, any_size):
    keys = random.choice(["hot"] * 20 + [None] * 10 + list("abxyz"), 400)
    pdf = pd.DataFrame(
        {"key": keys, "step": range(400), "amount": random.integers(-5, 50, 400)}
    )
    groups = pdf.groupby("key", dropna=False).amount
    expected = pdf.assign(
        amount_through=groups.cumsum(), amount_total=groups.transform("sum")
    )
    assert_same_rows(
        with_running_totals(table(pdf[::-1]), ["key"], ["step"], ["amount"]), expected
    )


def test_tree_aggregation_merges_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(matrices, "FAN_IN", 3)
    df = (
        spark.range(0, 1000, numPartitions=20)
        .where("id >= 100")
        .selectExpr("double(id) AS x")
    )
    assert matrices.aggregate_matrices(
        df, lambda matrix: (len(matrix), matrix.sum())
    ) == (900, 494_550)
    blocks = matrices.as_blocks(
        df, lambda batches: (batch["x"].to_numpy() for batch in batches)
    )
    assert matrices.sum_over_blocks(
        blocks, lambda block: (len(block), block.sum())
    ) == (900, 494_550)


def test_nearest_neighbour_search_handles_poles_and_antimeridian(
    table, random, any_size
):
    def make_points(prefix, count):
        lat = [
            *random.uniform(-90, 90, count),
            *random.normal(40, 1e-4, count),
            89.99,
            0.0,
        ]
        lon = [
            *random.uniform(-180, 180, count),
            *random.normal(-100, 1e-4, count),
            count,
            (-1) ** count * 179.99,
        ]
        return pd.DataFrame(
            {"name": [f"{prefix}{n}" for n in range(len(lat))], "lat": lat, "lon": lon}
        )

    queries = make_points("w", 31)
    known = make_points("k", 200)
    miles = np.array(
        [
            great_circle_miles(row.lat, row.lon, known.lat, known.lon)
            for row in queries.itertuples()
        ]
    )
    expected = queries[["name"]].assign(
        nearest=known.name.to_numpy()[miles.argmin(axis=1)], miles=miles.min(axis=1)
    )
    assert_same_rows(find_nearest_points(table(queries), table(known)), expected)


def test_nearest_neighbour_search_is_empty_without_valid_known_points(spark):
    schema = "name string, lat double, lon double"
    query_df, known_df = (
        create_local_df(spark, [point], schema)
        for point in (("a", 1.0, 2.0), ("b", None, 2.0))
    )
    assert find_nearest_points(query_df, known_df).isEmpty()


@pytest.mark.parametrize("window", [0, 15, 16, 37])
def test_pair_error_sums_match_brute_force_join(spark, table, random, window):
    def make_events(count):
        load_ids = random.choice(
            ["busy"] * 40 + [f"load {n}" for n in range(60)], count
        )
        rates = random.choice([0.5, 700.0, *random.uniform(1, 3000, 20)], count)
        return pd.DataFrame(
            {"load_id": load_ids, "at": random.integers(-40, 40, count), "rate": rates}
        )

    offers = make_events(150).assign(day=random.integers(0, 4, 150))
    outcomes = make_events(150)
    pairs = offers.merge(outcomes, on="load_id").query(f"0 <= at_y - at_x <= {window}")
    abs_err = (pairs.rate_y - pairs.rate_x).abs()
    error_terms = pairs[["day"]].assign(
        pair_count=1,
        absolute_sum=abs_err,
        squared_sum=abs_err**2,
        percentage_sum=100 * abs_err / pairs.rate_y.clip(1),
    )
    with as_if_huge(spark):
        actual_df = compute_pair_error_sums(
            table(offers), table(outcomes), window, "day"
        )
        assert_same_rows(actual_df, error_terms.groupby("day", as_index=False).sum())


def reference_correlations(pdf):
    pair_counts = pdf.notna().astype(int).T @ pdf.notna().astype(int)
    pair_stats = pd.DataFrame(
        {
            "pair_count": pair_counts.unstack(),
            "correlation": pdf.corr("spearman").unstack(),
        }
    )
    return pair_stats.rename_axis(["measure_a", "measure_b"]).reset_index()
