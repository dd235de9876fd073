import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from haulcast.llm import quality_classifier
from haulcast.llm.quality_classifier import (
    FtrlOptimizer,
    fit_quality_classifier,
    extract_hashed_features,
)
from haulcast.runtime import create_local_df
from tests.llm.made_up import EDGE_CASE_TEXTS, create_corpus_df, is_junk, make_corpus


def create_labels_df(spark, doc_ids, *extra_rows):
    return create_local_df(
        spark,
        [*((doc_id, int(not is_junk(doc_id))) for doc_id in doc_ids), *extra_rows],
        "doc_id bigint, label int",
    )


def test_ftrl_update_matches_published_per_coordinate_rule():
    ftrl = FtrlOptimizer(alpha=0.3, beta=0.7, l1=0.4, l2=0.2)
    rng = np.random.default_rng(1)
    state = np.zeros((2, 30))
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i):
        return (
            0
            if abs(z[i]) <= 0.4
            else -(z[i] - math.copysign(0.4, z[i]))
            / ((0.7 + math.sqrt(n[i])) / 0.3 + 0.2)
        )

    for _ in range(100):
        features, values, label = (
            rng.permutation(30)[:5],
            rng.random(5),
            rng.integers(2),
        )
        ftrl.update(state, features, values, label)
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(features, values)))
        )
        for i, x in zip(features, values):
            gradient = (probability - label) * x
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.3 * compute_weight(i)
            n[i] += gradient**2
    assert ftrl.weights(state) == pytest.approx(
        [compute_weight(i) for i in range(30)]
    ) and 0 in ftrl.weights(state)


def test_features_are_l2_normalized_and_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["x", "x x"]
    per_text_features = [
        extract_hashed_features(pa.array([text]), 18) for text in texts
    ]
    for batched, unbatched in zip(
        extract_hashed_features(pa.array(texts), 18), zip(*per_text_features)
    ):
        np.testing.assert_array_equal(batched, np.concatenate(unbatched))
    assert [values @ values for _, values, _ in per_text_features] == pytest.approx(
        [0, 0, 0] + [1] * (len(texts) - 3)
    )


@pytest.mark.parametrize("shard_examples", [2000, 60])
def test_classifies_held_out_documents_with_one_or_many_shards(
    spark, monkeypatch, shard_examples
):
    monkeypatch.setattr(quality_classifier, "SHARD_EXAMPLES", shard_examples)
    documents = create_corpus_df(spark, make_corpus(500))
    classifier = fit_quality_classifier(documents, create_labels_df(spark, range(300)))
    scored = (
        documents.filter("doc_id >= 300").select("doc_id", classifier.score()).collect()
    )
    assert all((score >= 0.7) != is_junk(doc_id) for doc_id, score in scored)


def test_scores_edge_cases_and_is_unaffected_by_dirty_labels_or_partitioning(
    spark, odd_documents, odd_rows
):
    baseline = fit_quality_classifier(
        create_corpus_df(spark, odd_rows[::-1], 1),
        create_labels_df(spark, range(120)),
        bits=12,
    )
    dirty_labels = create_labels_df(
        spark, [*range(120), 4, 4, 9999], (None, 1), (7, None), (8, 5)
    )
    classifier = fit_quality_classifier(odd_documents, dirty_labels, bits=12)
    np.testing.assert_array_equal(classifier.weights.value, baseline.weights.value)
    scored = odd_documents.select("text", classifier.score()).collect()
    assert len(scored) == len(odd_rows) and all(0 <= score <= 1 for _, score in scored)
    assert (
        dict(scored)[None]
        == dict(scored)[""]
        == pytest.approx(1 / (1 + math.exp(-baseline.weights.value[-1])))
    )


def test_sample_size_is_capped_and_untrained_model_scores_one_half(
    spark, odd_documents, no_documents
):
    labels = create_labels_df(spark, [*range(60), *range(5000, 9000)])
    small_model, large_model = (
        fit_quality_classifier(odd_documents, labels, limit) for limit in (2, 60)
    )
    assert (small_model.examples, large_model.examples) == (2, 60)
    assert (
        0
        < np.count_nonzero(small_model.weights.value)
        < min(np.count_nonzero(large_model.weights.value), 2 * 2 * 150 + 50)
    )
    untrained_model = fit_quality_classifier(no_documents, create_labels_df(spark, []))
    assert {
        score for (score,) in odd_documents.select(untrained_model.score()).collect()
    } == {0.5}
    assert no_documents.select(untrained_model.score()).collect() == []
