"""A pretrained byte-level language model using prediction by partial matching (PPM).

Each byte is encoded in the longest context in which it occurred during training. Each longer context adds an *escape*,
whose count is the number of distinct bytes seen in that context (method C). After an escape, those bytes are *excluded*
from the next shorter context. Below the empty context, the model falls back to a uniform distribution over the
remaining bytes.

The trie is stored as a table with one row per node. The ``node`` id encodes its path as a sentinel 1 followed by the
bytes, so the parent is ``node >> 8`` and the root is 1. Any byte that follows a context also follows its suffix, so
exclusion only rescales the shorter context by a factor determined by the longer one. That factor is folded into the
stored escape probability.

Edge cases: a null or blank text is encoded as just the end byte, and long texts are not truncated. Duplicate rows are
each counted and scored, and null ids are preserved. Training on an empty table gives the uniform model, and scoring one
returns no rows. Other columns are ignored.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulcast.functions.expressions import alias_exprs
from haulcast.llm.count_models import CountModel, count_keys
from haulcast.llm.texts import (
    byte_lengths,
    join_parts,
    row_offsets,
    raw_bytes,
    row_sums,
    split_words,
)
from haulcast.runtime import materialize, materialize_as_parquet

# Whitespace is normalised to single spaces, so a newline can safely mark the start and end of each text.
_BOUNDARY_MARKER = "\n"
_ALPHABET_SIZE = 256
_MAX_ORDER = 6


def fit_ppm(documents: DataFrame, order: int = 4) -> CountModel:
    """Fit a PPM model by building an unpruned trie of all contexts of up to ``order`` bytes in the documents.

    Each text is encoded as UTF-8, with ASCII letters lower-cased, words separated by single spaces and an end byte
    appended. The model outputs ``score`` (the log10 probability) and ``bits_per_byte`` (the code length). A null or
    empty text is encoded as just the end byte. With no training data, every byte costs 8 bits.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
    leaves_df = count_keys(
        documents, lambda texts: _extract_leaf_nodes(order, texts)[0], "node", "bigint"
    )
    exploded_df = leaves_df.selectExpr(
        "*", f"explode(sequence(1, {order + 1})) AS depth"
    )
    counts_df = exploded_df.groupBy(
        "depth", *alias_exprs(node=_suffix_node("depth"))
    ).agg(*alias_exprs(count="sum(count)"))
    # From here on, every window partition, join key and group has at most 256 rows.
    nodes_df = materialize(
        counts_df.selectExpr(
            "*", "sum(count + 1) OVER (PARTITION BY shiftright(node, 8)) AS mass"
        )
    )
    suffixes_df = nodes_df.selectExpr(
        "node AS suffix", "count AS suffix_count", "mass AS suffix_mass"
    ).hint("merge")
    joined_df = nodes_df.selectExpr(
        "*", f"{_suffix_node('(depth - 1)')} AS suffix"
    ).join(suffixes_df, "suffix", "left")
    total_mass = f"coalesce(max(suffix_mass), {_ALPHABET_SIZE})"
    excluded_mass = "sum(coalesce(suffix_count, 1))"
    contexts_df = joined_df.groupBy(*alias_exprs(node="shiftright(node, 8)")).agg(
        *alias_exprs(
            uses="sum(count)",
            log_escape=f"log10(count(*) / max(mass) * {total_mass} / ({total_mass} - {excluded_mass}))",
        )
    )
    trie_df = nodes_df.join(contexts_df, "node", "full").selectExpr(
        "node",
        "greatest(count, uses) AS count",
        "log10(count / mass) AS log_symbol",
        "log_escape",
    )
    output_schema = "score double, bits_per_byte double"
    return CountModel(
        materialize_as_parquet(trie_df),
        partial(_get_required_nodes, order),
        partial(_score_texts, order),
        output_schema,
    )


def _suffix_node(depth_expr: str) -> str:
    """Return a SQL expression for the node id of the last ``depth_expr`` bytes of ``node``."""
    return f"node & (shiftleft(1L, 8 * {depth_expr}) - 1) | shiftleft(1L, 8 * {depth_expr})"


def _extract_leaf_nodes(order: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the node id of each encoded byte in its full context, and the number of encoded bytes per text."""
    normalised = join_parts(*split_words(pc.ascii_lower(texts)), " ")
    padded = pc.binary_join_element_wise(
        _BOUNDARY_MARKER * order, normalised, _BOUNDARY_MARKER, ""
    )
    buffer = np.append(np.zeros(7, np.uint8), raw_bytes(padded))
    sizes = byte_lengths(padded)
    is_encoded = np.ones(sizes.sum(), bool)
    is_encoded[row_offsets(sizes)[:-1, None] + np.arange(order)] = False
    nodes = np.ndarray(len(is_encoded), ">i8", buffer, strides=1).astype(np.int64)[
        is_encoded
    ]
    nodes &= (1 << 8 * (order + 1)) - 1
    nodes |= 1 << 8 * (order + 1)
    return pa.array(nodes), sizes - order


def _build_context_paths(order: int, leaves: pa.Array) -> np.ndarray:
    """Return the symbol nodes stacked with their context nodes, for each leaf at every order from 0 to ``order``."""
    sentinel_bits = 1 << 8 * np.arange(1, order + 2)[:, None]
    symbol_nodes = leaves.to_numpy() & (sentinel_bits - 1) | sentinel_bits
    return np.stack([symbol_nodes, symbol_nodes >> 8])


def _get_required_nodes(order: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        _build_context_paths(
            order, _extract_leaf_nodes(order, texts)[0].unique()
        ).ravel()
    )


def _score_texts(order: int, texts: pa.Array, trie: pa.Table) -> dict[str, np.ndarray]:
    leaves, sizes = _extract_leaf_nodes(order, texts)
    encoded_leaves = leaves.dictionary_encode()
    paths = _build_context_paths(order, encoded_leaves.dictionary)
    trie_idx = pc.index_in(paths.ravel(), trie["node"])
    log_symbols = (
        trie["log_symbol"]
        .take(trie_idx[: paths[0].size])
        .to_numpy()
        .reshape(paths[0].shape)
    )
    log_escapes = (
        trie["log_escape"]
        .take(trie_idx[paths[0].size :])
        .fill_null(0)
        .to_numpy()
        .reshape(paths[0].shape)
    )
    log_probs = np.full(len(encoded_leaves.dictionary), -math.log10(_ALPHABET_SIZE))
    for log_symbol, log_escape in zip(log_symbols, log_escapes, strict=True):
        log_probs = np.where(np.isnan(log_symbol), log_escape + log_probs, log_symbol)
    score = row_sums(log_probs[encoded_leaves.indices.to_numpy()], sizes)
    return {"score": score, "bits_per_byte": -score * math.log2(10) / sizes}
