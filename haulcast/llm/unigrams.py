"""A word unigram model with add-one smoothing, used as a baseline for more complex language models."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulcast.llm.count_models import CountModel, count_keys
from haulcast.llm.texts import row_sums, split_words
from haulcast.runtime import materialize_as_parquet

# End-of-text token. It is uppercase, so it cannot collide with a lowercased word.
_END_TOKEN = "END"


def fit_unigrams(documents: DataFrame) -> CountModel:
    """Fit a unigram model by counting ASCII-lowercased words plus one end token per document.

    The model scores a text with ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and
    ``base_score``, the sum of log10((count + 1) / (train_tokens + vocabulary size + 1)). A null or empty text has
    only the end token. If the training set is empty, every ``base_score`` is 0.
    """
    counts_df = materialize_as_parquet(
        count_keys(documents, _all_tokens, "word", "string")
    )
    total_tokens, vocab_size = counts_df.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()

    def score(texts: pa.Array, model_counts: pa.Table) -> dict[str, np.ndarray]:
        tokens, lengths = _tokenize(texts)
        # Build the hash table from this batch's words rather than the much larger model vocabulary.
        words = tokens.dictionary_encode()
        in_vocab = model_counts.filter(pc.is_in(model_counts["word"], words.dictionary))
        word_counts = (
            in_vocab["count"]
            .take(pc.index_in(words.dictionary, in_vocab["word"]))
            .fill_null(0)
        )
        counts = word_counts.take(words.indices).to_numpy()
        return {
            "n_tokens": lengths,
            "n_known": row_sums(counts > 0, lengths),
            "train_tokens": np.full(len(texts), total_tokens),
            "base_score": row_sums(
                np.log10(counts + 1) - math.log10(total_tokens + vocab_size + 1),
                lengths,
            ),
        }

    score_schema = (
        "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double"
    )
    return CountModel(counts_df, _all_tokens, score, score_schema)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(
        pc.binary_join_element_wise(pc.ascii_lower(texts), _END_TOKEN, " ")
    )


def _all_tokens(texts: pa.Array) -> pa.Array:
    return _tokenize(texts)[0]
