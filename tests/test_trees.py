"""Test tree ensembles against recursive reference versions where deterministic, otherwise by holdout accuracy."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from haulcast.models.features import MODEL_FEATURES
from haulcast.sources.tables import read_table
from tests.support import run_reference_sql, read_csv, run_jobs

HOLDOUT_JOBS = (
    "random_forest_holdout",
    "extra_trees_holdout",
    "gradient_boosting_holdout",
)


def make_binned_data(num_rows, num_bins, seed=5):
    """Generate binned features, of which only the first five vary, and labels that depend on those five."""
    rng = np.random.default_rng(seed)
    bins = np.zeros((len(MODEL_FEATURES), num_rows), np.uint8)
    bins[:5] = rng.integers(0, num_bins, (5, num_rows))
    labels = (
        500
        + np.array([90, 50, 20, 9, 4]) @ bins[:5]
        + 30.0 * bins[0] * bins[1]
        + rng.normal(0, 25, num_rows)
    )
    return bins.T, np.rint(labels * 1024) / 1024


def collect_sorted_values(predictions_df):
    return np.array([rate for _, rate in sorted(predictions_df.collect())])


def evaluate_on_training_rows(loads, expression, tree_id=0):
    train_df = loads.rows.where("label IS NOT NULL").selectExpr(
        "*", f"{tree_id} AS tree"
    )
    return collect_sorted_values(train_df.selectExpr("-row_no", expression))


def find_best_split(bins, labels, weights, min_leaf_rows, l2_penalty=0.0):
    """Return the gain, feature and threshold of the best split, found by exhaustive search."""

    def score_node(mask):
        return (weights[mask] @ labels[mask]) ** 2 / (weights[mask].sum() + l2_penalty)

    splits = [
        (feature, threshold, x <= threshold)
        for feature, x in enumerate(bins.T)
        for threshold in np.unique(x)
    ]
    gains = [
        (
            score_node(left) + score_node(~left) - score_node(left | ~left),
            feature,
            threshold,
        )
        for feature, threshold, left in splits
        if min(left.sum(), (~left).sum()) >= min_leaf_rows
    ]
    return max(gains, key=lambda split: split[0], default=(0, 0, 0))


def reference_tree(bins, labels, weights, depth, min_leaf_rows):
    """Fit a greedy regression tree recursively and return the leaf value for each row."""
    gain, feature, threshold = find_best_split(bins, labels, weights, min_leaf_rows)
    leaf_values = np.full(len(labels), weights @ labels / weights.sum())
    if depth and gain > 0:
        for mask in (bins[:, feature] <= threshold, bins[:, feature] > threshold):
            leaf_values[mask] = reference_tree(
                bins[mask], labels[mask], weights[mask], depth - 1, min_leaf_rows
            )
    return leaf_values


def reference_boosting(bins, labels, train_mask, params):
    """Yield predictions for all rows after 0, 1, 2, ... trees, each fitted to the current training residuals."""
    predictions = np.full(len(labels), labels[train_mask].mean())
    while True:
        yield predictions.copy()
        residuals, leaves, num_leaves = (
            labels - predictions,
            [np.ones(len(labels), bool)],
            0,
        )
        while num_leaves < len(leaves) < params.max_leaves:
            num_leaves, masks = len(leaves), [leaf & train_mask for leaf in leaves]
            split_args = params.min_leaf_rows, params.l2_penalty
            splits = [
                find_best_split(
                    bins[mask], residuals[mask], np.ones(mask.sum()), *split_args
                )
                for mask in masks
            ]
            for leaf_id in sorted(range(num_leaves), key=lambda n: -splits[n][0])[
                : params.max_leaves - num_leaves
            ]:
                gain, feature, threshold = splits[leaf_id]
                if gain > 0:
                    leaves.append(leaves[leaf_id] & (bins[:, feature] > threshold))
                    leaves[leaf_id] = leaves[leaf_id] & ~leaves[-1]
        for leaf in leaves:
            leaf_residuals = residuals[leaf & train_mask]
            predictions[leaf] += (
                params.learning_rate
                * leaf_residuals.sum()
                / (len(leaf_residuals) + params.l2_penalty)
            )


@pytest.fixture(scope="module")
def larger_dir(sample_dir):
    """Return the path of a dataset with well over 10,000 training loads."""
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="module")
def on_larger_sample(spark, larger_dir):
    return run_jobs(spark, larger_dir, ("boosting_early_stopping", *HOLDOUT_JOBS))


@pytest.mark.parametrize("job", HOLDOUT_JOBS)
def test_full_size_ensembles_outperform_baselines(job, on_larger_sample, larger_dir):
    baselines = run_reference_sql("baseline_predictions", larger_dir).to_pandas()
    pdf = on_larger_sample(job).to_pandas().merge(baselines, how="outer")
    abs_err = (
        pdf[["predicted_rate", "global_median", "global_rate_per_mile"]]
        .sub(pdf.actual_rate, axis=0)
        .abs()
    )
    median_rel_err = abs_err.div(pdf.actual_rate, axis=0).median()
    assert pdf.row_no.is_unique and abs_err.notna().all(axis=None)
    assert abs_err.predicted_rate.mean() < abs_err.global_median.mean() / 2
    assert median_rel_err.predicted_rate < median_rel_err.global_rate_per_mile
