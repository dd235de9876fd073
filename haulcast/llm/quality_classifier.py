"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are unigrams and bigrams of both words and *word shapes*, which generalise to unseen vocabulary. A shape
encodes the character classes of a word's first and last characters, and whether it repeats the previous word. Counts
are sqrt-scaled and L2-normalised so that scores are comparable across text lengths.

Training is parallelised by iterative parameter mixing: each shard applies the per-coordinate updates of McMahan et al.
(2013) starting from the global state, and the shard states are averaged to form the next global state.

Edge cases: a null or blank text is scored using only the intercept, and long texts are not truncated. Duplicate rows
get identical scores and are deduplicated for training. Rows with a null id are scored but excluded from training. With
an empty table or no labels, every score is 0.5. Scores depend only on ``text``.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from haulcast.functions.expressions import alias_exprs
from haulcast.llm.corpus import select_id_and_text
from haulcast.llm.texts import (
    byte_lengths,
    chunk_slices,
    row_offsets,
    map_texts_in_chunks,
    parent_row_indices,
    raw_bytes,
    row_sums,
    split_words,
)
from haulcast.operators.joins import Lookup
from haulcast.runtime import materialize_with_metrics

SHARD_EXAMPLES = 2000
# Each word produces about four features, so feature extraction uses smaller chunks than usual.
_CHUNK_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 penalties. The state has rows ``z`` and ``n``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place from one example. The indices in ``features`` must be unique."""
        z, n = active_state = state[:, features]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[:, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: broadcast weights (``2 ** bits`` hashed features, then the intercept) and training row count."""

    weights: Broadcast
    bits: int
    examples: int

    def score(self, text: str = "text") -> Column:
        """Return the probability of label 1. Texts without words use only the intercept; untrained models give 0.5."""

        def predict(texts: pa.Array) -> pa.Array:
            weights, margins = self.weights.value, []
            for chunk in chunk_slices(byte_lengths(texts), _CHUNK_BYTES):
                features, values, counts = extract_hashed_features(
                    texts[chunk], self.bits
                )
                margins.append(
                    row_sums(weights[features] * values, counts) + weights[-1]
                )
            return pa.array(_sigmoid(np.concatenate(margins)))

        return map_texts_in_chunks(predict, text, "double")


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    bits: int = 18,
    rounds: int = 2,
    epochs: int = 3,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityClassifier:
    """Fit a classifier to predict ``labels`` (``doc_id`` and a ``label`` of 0 or 1) from document text.

    At most ``max_examples`` labels are sampled by id hash. Labels that are null, are not 0 or 1, or match no document
    are ignored, and duplicate rows are dropped. In each of the ``rounds``, every shard makes ``epochs`` passes over
    its examples, in an order that does not depend on the partitioning or row order of the inputs.
    """
    sc = documents.sparkSession.sparkContext
    valid_labels_df = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "double(label) AS label")
        .dropna()
        .filter("label IN (0, 1)")
    )
    matched_labels_df = Lookup.of(valid_labels_df.distinct()).join(
        select_id_and_text(documents).select("doc_id"), ["doc_id"], "inner"
    )
    sampled_labels_df = (
        matched_labels_df.distinct()
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_examples)
    )
    labelled_df = select_id_and_text(documents).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    deduped_df = labelled_df.selectExpr(
        "xxhash64(doc_id, text, label) AS draw", "text", "label"
    ).dropDuplicates(["draw"])
    examples_df, metrics = materialize_with_metrics(deduped_df, total="count(*)")
    num_shards = max(math.ceil(metrics["total"] / SHARD_EXAMPLES), 1)
    sharded_df = examples_df.withColumn(
        "shard", expr(f"int(pmod(draw, {num_shards}))")
    ).repartitionById(num_shards, "shard")

    state = np.zeros((2, (1 << bits) + 1))
    for _ in range(rounds):
        state_bc = sc.broadcast(state)

        def train(shard: pa.Table) -> pa.Table:
            return _train_shard(
                optimizer,
                state_bc.value,
                bits,
                epochs,
                shard,
                len(shard) / metrics["total"],
            )

        deltas_df = sharded_df.groupBy("shard").applyInArrow(
            train, "feature bigint, z double, n double"
        )
        mean_deltas = (
            deltas_df.groupBy("feature")
            .agg(*alias_exprs(z="sum(z)", n="sum(n)"))
            .toArrow()
        )
        state_bc.destroy()
        state[:, mean_deltas["feature"].to_numpy()] += (
            mean_deltas["z"].to_numpy(),
            mean_deltas["n"].to_numpy(),
        )
    return QualityClassifier(
        sc.broadcast(optimizer.weights(state)), bits, metrics["total"]
    )


def extract_hashed_features(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as flat arrays of indices and values, plus the number of features per text."""
    words, counts = split_words(texts)
    encoded_words = words.dictionary_encode()
    text_idx = parent_row_indices(counts)
    vocabulary = encoded_words.dictionary.cast(pa.binary())
    word_ids = encoded_words.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary.to_numpy(False)),
        np.uint64,
        len(vocabulary),
    )
    char_classes = _build_char_class_table()[raw_bytes(vocabulary)]
    offsets = row_offsets(byte_lengths(vocabulary))
    shapes = (
        char_classes[offsets[:-1]].astype(np.uint64) << 8
        | char_classes[offsets[1:] - 1]
    )[word_ids]
    same_text = text_idx[1:] == text_idx[:-1]
    shapes[1:][same_text & (word_ids[1:] == word_ids[:-1])] |= 1 << 16

    keys = []
    for tokens in (hashes[word_ids], shapes):
        unigrams = tokens * _HASH_MULTIPLIER
        bigrams = (unigrams[:-1] + tokens[1:]) * _HASH_MULTIPLIER
        for ngrams, row_idx in (
            (unigrams, text_idx),
            (bigrams[same_text], text_idx[1:][same_text]),
        ):
            keys.append(row_idx << bits | (ngrams >> (64 - bits)).view(np.int64))
    unique_keys, key_counts = np.unique(np.concatenate(keys), return_counts=True)
    sizes = np.bincount(unique_keys >> bits, minlength=len(texts))
    return (
        unique_keys & ((1 << bits) - 1),
        np.sqrt(key_counts / np.repeat(row_sums(key_counts, sizes), sizes)),
        sizes,
    )


def _train_shard(
    optimizer: FtrlOptimizer,
    global_state: np.ndarray,
    bits: int,
    epochs: int,
    shard: pa.Table,
    shard_weight: float,
) -> pa.Table:
    """Train on one shard and return its delta from the global state, weighted by its fraction of all examples."""
    sorted_shard, rows = shard.sort_by("draw"), []
    texts = sorted_shard["text"].combine_chunks()
    for chunk in chunk_slices(byte_lengths(texts), _CHUNK_BYTES):
        features, values, counts = extract_hashed_features(texts[chunk], bits)
        for start, end in pairwise(row_offsets(counts)):
            rows.append(
                (
                    np.append(features[start:end], 1 << bits),
                    np.append(values[start:end], 1.0),
                )
            )
    state = global_state.copy()
    for _ in range(epochs):
        for (features, values), label in zip(
            rows, sorted_shard["label"].to_pylist(), strict=True
        ):
            optimizer.update(state, features, values, label)
    z, n = delta = (state - global_state) * shard_weight
    changed_idx = np.flatnonzero(delta.any(axis=0))
    return pa.table({"feature": changed_idx, "z": z[changed_idx], "n": n[changed_idx]})


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _build_char_class_table() -> np.ndarray:
    """Map each byte to a class: ``a`` for lowercase and non-ASCII, ``A`` for uppercase, ``0`` for digits, or itself."""
    char_classes = np.arange(256, dtype=np.uint8)
    for first, last, char_class in (
        ("a", "z", "a"),
        ("\x80", "\xff", "a"),
        ("A", "Z", "A"),
        ("0", "9", "0"),
    ):
        char_classes[ord(first) : ord(last) + 1] = ord(char_class)
    return char_classes
