import math

import numpy as np
import pytest

from haulcast.llm import neighbours
from haulcast.llm.neighbours import build_index
from haulcast.runtime import create_local_df


def create_vectors_df(spark, rows):
    df = create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    return df.selectExpr(
        "*", "'x' AS score", "'x' AS tile", "'x' AS code", "'x' AS query_id"
    )


def brute_force_neighbours(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: math.sumprod(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


@pytest.fixture(scope="module")
def cloud():
    """Generate vectors with varying norms around a common offset, a third of which are identical."""
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((1500, 48)) * rng.uniform(0.5, 2, (1500, 1)) + 0.5
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    return dict(enumerate(vectors.tolist()))


def test_recall_scores_and_ties_across_many_tiles(
    spark, cloud, monkeypatch, tight_limits
):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 256 * 120)
    df = create_vectors_df(spark, cloud.items())
    actual = sorted(build_index(df).search(df.where("vec_id % 10 = 0"), 5).collect())
    expected = brute_force_neighbours(cloud, range(0, 1500, 10), 5)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert (
        np.mean(
            [
                actual_row[:3] == expected_row[:3]
                for actual_row, expected_row in zip(actual, expected)
            ]
        )
        > 0.99
    )
    exact_scores = [
        math.sumprod(cloud[row.query_id], cloud[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(exact_scores, rel=1e-12)


def test_quantized_estimates_are_unbiased_and_match_reported_error(spark, cloud):
    index = build_index(
        create_vectors_df(
            spark, [(vec_id, vector) for vec_id, vector in cloud.items() if vec_id % 3]
        )
    )
    rows, (centroid, rotation) = index.rows.toPandas(), index.basis.value
    signs = (
        2.0
        * np.unpackbits(np.frombuffer(b"".join(rows.code), np.uint8)).reshape(
            len(rows), -1
        )
        - 1
    )
    queries = np.linalg.qr(np.random.default_rng(2).standard_normal((48, 48))).Q
    estimates = (queries @ centroid)[
        :, None
    ] + queries @ rotation @ signs.T * rows.scale.to_numpy()
    z_scores = (
        estimates - queries @ np.stack(rows.embedding).T
    ) / rows.error.to_numpy()
    assert (
        abs(z_scores.mean()) < 0.05
        and 0.5 < z_scores.std() < 1.05
        and (np.abs(z_scores) < 3).mean() > 0.995
    )


def test_search_ignores_invalid_and_duplicate_rows(spark):
    valid = {
        1: [1.0, 0, 0],
        2: [2.0, 1, 0],
        3: [2.0, -1, 0],
        4: [-1.0, 0, 5],
        2**60: [2.0**100, 0, 0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0],
        [math.nan, 1, 0],
        [math.inf, 1, 0],
    ]
    rows = [
        *valid.items(),
        (2, valid[2]),
        (5, [3.0]),
        (None, [9.0, 9, 9]),
        *enumerate(invalid, 10),
    ]
    df, valid[5] = create_vectors_df(spark, rows), [3.0, 0, 0]
    assert sorted(
        map(tuple, build_index(df).search(df).collect())
    ) == brute_force_neighbours(valid, sorted(valid), 20)


def test_handles_empty_input_single_vector_and_identical_vectors(spark):
    empty_df, single_df, identical_df = (
        create_vectors_df(spark, [(i, [0.5, 0.25]) for i in range(size)])
        for size in (0, 1, 400)
    )
    assert (
        build_index(empty_df).search(single_df).collect()
        == build_index(single_df).search(empty_df).collect()
        == []
    )
    assert build_index(single_df).search(single_df).collect() == []
    assert [
        row.vec_id
        for row in sorted(build_index(identical_df).search(single_df, 3).collect())
    ] == [1, 2, 3]


def test_pruning_duplicate_vectors_within_tile_preserves_results(spark, monkeypatch):
    vectors = {vec_id: [1.0 + vec_id % 2, 0.5] for vec_id in reversed(range(200))}
    df = create_vectors_df(spark, vectors.items())
    monkeypatch.setattr(neighbours, "MIN_BLOCKS", 1)
    assert sorted(
        map(tuple, build_index(df).search(df, 3).collect())
    ) == brute_force_neighbours(vectors, range(200), 3)
    assert sorted(
        neighbours._limit_duplicate_vectors(df.toArrow(), 2, 4)["vec_id"].to_pylist()
    ) == list(range(8))
