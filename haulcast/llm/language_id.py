"""Language identification with a string kernel.

The kernel of two passages is the number of character n-grams of length 1 to ``longest`` that they share (a blended
spectrum kernel), normalised so that a passage's kernel with itself is 1. A one-vs-rest kernel ridge regression is
fitted per language, restricted to the span of a few landmark texts (the Nystroem method).

Longer texts contain more rare n-grams that no landmark shares, so a long text featurized as a single set would have
low similarity to every landmark. Texts are therefore split into passages of bounded length, whose features are averaged
with their distinct n-gram counts as weights. N-grams are stored as sparse indices in a hash space much larger than the
number of n-grams in a passage.

Edge cases: null texts and texts without letters are labelled ``und``, and long texts are not truncated. Rows with a
null language get predictions but are excluded from training. Duplicate rows get identical results, and ties are broken
by language name. A model trained on an empty table always predicts ``und``. Predictions depend only on ``text``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from haulcast.errors import DataQualityError
from haulcast.llm.corpus import select_id_and_text
from haulcast.llm.texts import (
    as_binary,
    byte_lengths,
    chunk_slices,
    map_texts_in_chunks,
    parent_row_indices,
    row_sums,
)
from haulcast.operators.matrices import Summary, add_summaries, aggregate_batches
from haulcast.runtime import create_local_df, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
# A chunk has at most 256 rows, so a dense block of its features stays within a few tens of megabytes.
_CHUNK_BYTES = 256 << 10
_NGRAMS_PER_BLOCK = 1 << 14
# Above this many (language, n-gram) weights, the model stores per-landmark weights, which is slower but equivalent.
_MAX_GRAM_WEIGHTS = 8 << 20


class _SparseRows(NamedTuple):
    """A sparse matrix stored as per-row entry counts and flat arrays of hashed n-grams and values."""

    counts: np.ndarray
    grams: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SpectrumFeaturizer:
    """The kernel's feature map: presence of ``2 ** bits`` hashed n-grams in the passages of a lower-cased text."""

    longest: int = 4
    bits: int = 20
    passage_chars: int = 2048

    def passages(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, _SparseRows]]:
        """Yield the parent text indices and L2-normalised presence vectors for each chunk of passages."""
        split_texts = [self._divide(f" {text} ".lower()) for text in texts.to_pylist()]
        text_idx = parent_row_indices(np.array(list(map(len, split_texts))))
        passages = [part for parts in split_texts for part in parts]
        for chunk in chunk_slices(np.array(list(map(len, passages))), _CHUNK_BYTES):
            yield text_idx[chunk], self._presence(passages[chunk])

    def features(self, texts: pa.Array) -> Iterator[tuple[slice, _SparseRows]]:
        """Yield each chunk's slice into ``texts`` and the weighted mean of the passage vectors per text."""
        for rows in chunk_slices(byte_lengths(texts), _CHUNK_BYTES):
            keys = np.zeros(0, np.int64)
            sums = np.zeros(0)
            totals = np.zeros(rows.stop - rows.start)
            for parent_idx, (counts, ngrams, values) in self.passages(texts[rows]):
                keys, inverse = np.unique(
                    np.r_[keys, parent_idx.repeat(counts) << self.bits | ngrams],
                    return_inverse=True,
                )
                sums = np.bincount(inverse, np.r_[sums, values * counts.repeat(counts)])
                np.add.at(totals, parent_idx, counts)
            text_idx, ngrams = np.divmod(keys, 1 << self.bits)
            yield rows, _SparseRows(
                np.bincount(text_idx),
                ngrams.astype(np.uint32),
                (sums / totals[text_idx]).astype(np.float32),
            )

    def _divide(self, text: str) -> list[str]:
        """Split a text into evenly sized passages, overlapping just enough that no n-gram is lost at a boundary."""
        num_parts = -(-len(text) // self.passage_chars)
        boundaries = (len(text) * part // num_parts for part in range(num_parts + 1))
        return [
            text[start : end + self.longest - 1] for start, end in pairwise(boundaries)
        ]

    def _presence(self, passages: list[str]) -> _SparseRows:
        code_points = np.frombuffer("".join(passages).encode("utf-32-le"), "<u4")
        base_keys = (np.arange(len(passages)) << self.bits).astype(
            np.min_scalar_type(len(passages) << self.bits)
        )
        row_starts = base_keys.repeat(list(map(len, passages)))
        ngrams = np.ones(len(code_points) + 1, np.uint32)
        key_arrays = []
        for offset in range(self.longest):
            ngrams = (ngrams[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
            keys = row_starts[offset:] | (ngrams >> (32 - self.bits))
            key_arrays.append(keys[row_starts[: len(ngrams)] == row_starts[offset:]])
        keys = np.sort(np.concatenate(key_arrays))
        keys = keys.compress(np.r_[True, keys[1:] != keys[:-1]])
        counts = np.diff(keys.searchsorted(base_keys), append=len(keys))
        ngrams = (keys & ((1 << self.bits) - 1)).astype(np.uint32)
        return _SparseRows(
            counts, ngrams, (counts**-0.5).astype(np.float32).repeat(counts)
        )


class _LandmarkWeights(NamedTuple):
    """Dual regression weights, one per landmark and language."""

    anchors: _SparseRows
    dual: np.ndarray

    def outputs(self, rows: _SparseRows) -> np.ndarray:
        return _compute_kernel_matrix(rows, self.anchors) @ self.dual


class _NgramWeights(NamedTuple):
    """Primal regression weights, one per language and landmark n-gram. Unseen n-grams map to the all-zero column 0."""

    columns: np.ndarray
    weights: np.ndarray

    def outputs(self, rows: _SparseRows) -> np.ndarray:
        columns = self.columns.take(rows.grams).astype(np.intp)
        return np.column_stack(
            [
                row_sums(lang_weights.take(columns) * rows.values, rows.counts)
                for lang_weights in self.weights
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier with its language labels and broadcast regression weights."""

    languages: list[str]
    weights: Broadcast
    spectrum: SpectrumFeaturizer

    def identify(self, text: str = "text") -> Column:
        """Return a struct of the predicted ``lang`` and its ``score``, the regression output clipped to [0, 1].

        The score is near 1 for a text in one trained language, near 0.5 for an even mix of two, and low for a text
        that resembles none of them. Ties go to the language that sorts first. The result is ``und`` with score 0 if
        the text is null or has no letters, or if the model had no training data.
        """

        def predict(texts: pa.Array) -> pa.Array:
            lang_idx, score, _ = self._judge(texts)
            labels = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
            return pa.StructArray.from_arrays(
                [labels, pa.array(score)], ["lang", "score"]
            )

        return map_texts_in_chunks(predict, text, "struct<lang: string, score: double>")

    def familiarity(self, text: str = "text") -> Column:
        """Score each text using the best language per passage, so switching language between them is not penalised."""
        return map_texts_in_chunks(
            lambda texts: pa.array(self._judge(texts)[2]), text, "double"
        )

    def _judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language index, score and familiarity for each text."""
        lang_idx, (score, familiarity) = np.full(
            len(texts), len(self.languages)
        ), np.zeros((2, len(texts)))
        valid_idx = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").to_numpy(False)
        )
        if self.languages and len(valid_idx):
            sums, (max_sums, totals) = np.zeros(
                (len(valid_idx), len(self.languages))
            ), np.zeros((2, len(valid_idx)))
            for text_idx, rows in self.spectrum.passages(texts.take(valid_idx)):
                weighted_scores = (
                    self.weights.value.outputs(rows) * rows.counts[:, None]
                )
                np.add.at(sums, text_idx, weighted_scores)
                np.add.at(max_sums, text_idx, weighted_scores.max(axis=1))
                np.add.at(totals, text_idx, rows.counts)
            lang_idx[valid_idx] = sums.argmax(axis=1)
            score[valid_idx], familiarity[valid_idx] = (
                sums.max(axis=1) / totals,
                max_sums / totals,
            )
        return lang_idx, score.clip(0, 1), familiarity.clip(0, 1)


def fit_language_model(
    documents: DataFrame,
    examples_per_language: int = 2500,
    landmarks: int = 256,
    penalty: float = 0.1,
    spectrum: SpectrumFeaturizer = SpectrumFeaturizer(),
) -> LanguageModel:
    """Fit a model to predict ``lang`` from ``text``, dropping duplicates and rows with a null language or no letters.

    About ``examples_per_language`` documents per language are sampled by hash; smaller languages are used in full.
    The ``landmarks`` are drawn from that sample, roughly balanced across languages. Increase their number for more
    than about twenty languages. Tasks return only aggregates, sized by the number of landmarks.
    """
    spark = documents.sparkSession
    examples_df = materialize(
        _sample_examples(select_id_and_text(documents, ["lang"]), examples_per_language)
    )
    languages = sorted(
        row.lang for row in examples_df.select("lang").distinct().collect()
    )
    if not languages:
        return LanguageModel([], spark.sparkContext.broadcast(None), spectrum)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, (counts, ngrams, values) in (
            chunk for batch in batches for chunk in spectrum.features(batch["text"])
        ):
            yield pa.record_batch(
                {
                    "grams": as_binary(ngrams, counts),
                    "values": as_binary(values, counts),
                }
            )

    landmark_rows = (
        examples_df.orderBy("draw")
        .limit(landmarks)
        .mapInArrow(featurize_batches, "grams binary, values binary")
        .collect()
    )
    landmark_rows.sort()
    ngrams = [np.frombuffer(row.grams, np.uint32) for row in landmark_rows]
    values = [np.frombuffer(row.values, np.float32) for row in landmark_rows]
    landmark_features = _SparseRows(
        np.array(list(map(len, ngrams))), np.concatenate(ngrams), np.concatenate(values)
    )
    landmarks_bc = spark.sparkContext.broadcast(landmark_features)

    def summarize_batch(batch: pa.RecordBatch) -> Summary:
        # Negative examples have target 0, which is also the output for a text sharing no n-grams with the landmarks.
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ]
        kernels = (
            (rows, _compute_kernel_matrix(features, landmarks_bc.value))
            for rows, features in spectrum.features(batch["text"])
        )
        return reduce(
            add_summaries,
            ((kernel.T @ kernel, kernel.T @ targets[rows]) for rows, kernel in kernels),
        )

    gram_matrix, moments = aggregate_batches(
        examples_df.select("text", "lang"), summarize_batch
    )
    # Least squares also handles the singular system caused by duplicate landmarks.
    dual = np.linalg.lstsq(
        gram_matrix
        + penalty * _compute_kernel_matrix(landmark_features, landmark_features),
        moments,
        rcond=1e-9,
    )[0]
    return LanguageModel(
        languages,
        spark.sparkContext.broadcast(
            _build_weights(landmark_features, dual, spectrum.bits)
        ),
        spectrum,
    )


def has_letter(text: str = "text") -> Column:
    """Return whether the text contains a Unicode letter, or null if the text is null."""
    return col(text).rlike(r"\p{L}")


def _sample_examples(documents: DataFrame, examples_per_language: int) -> DataFrame:
    """Return a sample stratified by language, with about 1,000 rows per partition.

    The ``draw`` column is uniform between 0 and the row count of the language.
    """
    lang_counts = (
        documents.dropna(subset="lang")
        .groupBy("lang")
        .count()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise DataQualityError(f"lang has more than {MAX_LANGUAGES} values")
    with_size_df = documents.join(
        broadcast(
            create_local_df(
                documents.sparkSession, lang_counts, "lang string, size bigint"
            )
        ),
        "lang",
    )
    with_draw_df = with_size_df.selectExpr(
        "text", "lang", "(xxhash64(doc_id, text) / pow(2, 64) + 0.5D) * size AS draw"
    )
    num_partitions = (
        sum(min(size, examples_per_language) for _, size in lang_counts) // 1000 + 1
    )
    sample_df = with_draw_df.filter(
        (col("draw") <= examples_per_language) & has_letter()
    )
    return sample_df.dropDuplicates(["lang", "draw"]).repartition(num_partitions)


def _build_weights(
    landmark_features: _SparseRows, dual: np.ndarray, bits: int
) -> _NgramWeights | _LandmarkWeights:
    vocabulary, inverse = np.unique(landmark_features.grams, return_inverse=True)
    if len(vocabulary) * dual.shape[1] > _MAX_GRAM_WEIGHTS:
        return _LandmarkWeights(landmark_features, dual)
    columns = np.zeros(1 << bits, np.min_scalar_type(len(vocabulary)))
    columns[vocabulary] = np.arange(len(vocabulary)) + 1
    weights = [
        np.bincount(
            inverse + 1,
            landmark_features.values * lang_dual.repeat(landmark_features.counts),
        )
        for lang_dual in dual.T
    ]
    return _NgramWeights(columns, np.array(weights, np.float32))


def _compute_kernel_matrix(left: _SparseRows, right: _SparseRows) -> np.ndarray:
    """Compute pairwise inner products of left and right rows, using dense blocks of their shared n-grams."""
    in_left, in_both = np.zeros(
        (2, int(max(left.grams.max(), right.grams.max())) + 1), bool
    )
    in_left[left.grams] = True
    in_both[right.grams] = in_left[right.grams]
    ngram_ranks = in_both.cumsum()

    def iter_dense_blocks(rows: _SparseRows) -> Iterator[np.ndarray]:
        entries = np.flatnonzero(in_both[rows.grams])
        row_idx = parent_row_indices(rows.counts)[entries]
        columns = ngram_ranks[rows.grams[entries]] - 1
        values = rows.values[entries]
        for start in range(0, ngram_ranks[-1], _NGRAMS_PER_BLOCK):
            block = np.zeros(
                (len(rows.counts), min(_NGRAMS_PER_BLOCK, ngram_ranks[-1] - start)),
                np.float32,
            )
            in_block = (columns >= start) & (columns < start + _NGRAMS_PER_BLOCK)
            block[row_idx[in_block], columns[in_block] - start] = values[in_block]
            yield block

    products = (
        left_block @ right_block.T
        for left_block, right_block in zip(
            iter_dense_blocks(left), iter_dense_blocks(right)
        )
    )
    return sum(products, np.zeros((len(left.counts), len(right.counts))))
