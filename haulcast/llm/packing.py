"""Pack documents into training sequences so that similar documents share a context window.

Each document's tokens are hashed into a count vector, which is projected to a few dimensions. Sorting along a Hilbert
curve through that space tends to place similar documents next to each other. The documents are concatenated in that
order and split every ``length`` tokens, so only the final sequence needs padding.

Edge cases: a null or empty text produces one segment containing the end id, and a long text spans as many sequences as
it needs. Equal keys are ordered by id, nulls last, and duplicate rows are kept. An empty table produces no segments.
Other columns are ignored.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from haulcast.functions.expressions import alias_exprs
from haulcast.llm.corpus import select_id_and_text
from haulcast.llm.texts import (
    as_binary,
    byte_lengths,
    parent_row_indices,
    chunk_batches,
    positions_in_row,
    raw_bytes,
)
from haulcast.llm.tokenizing import ID_TYPE, Encoder
from haulcast.operators.ordering import with_running_totals
from haulcast.runtime import shuffle_partitions, materialize_as_parquet

# Maximum positions per task for a shuffle hash join, which avoids sorting the token ids but cannot spill.
HASHED_POSITIONS = 1 << 21
_BUCKET_BITS = 10
_KEY_BITS = 60
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "curve_key bigint, ids binary"
)


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    end_id: int,
    length: int = 2048,
    dimensions: int = 6,
    seed: int = 42,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences of ``length`` tokens.

    Returns one row per segment: its ``doc_id``, ``start`` and ``length`` within the document, the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` within the sequence, the document's ``curve_key``, and its token
    ``ids``. A null or empty text is encoded as just ``end_id``. Documents with equal keys are ordered by ``doc_id``,
    regardless of how many share the key.
    """
    if length < 1 or not 2 <= dimensions <= _KEY_BITS // 2:
        raise ValueError(
            f"length must be positive and dimensions between 2 and {_KEY_BITS // 2}"
        )
    id_type = encoder.narrowest_type(end_id)
    projection = np.random.default_rng(seed).choice(
        [-1.0, 1.0], (1 << _BUCKET_BITS, dimensions)
    )

    def encode_with_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            ids, counts = encoder.encode(chunk["text"], end_id)
            keys = hilbert_keys(
                _compute_grid_cells(ids, counts, projection), _KEY_BITS // dimensions
            )
            binary_ids = as_binary(ids.astype(id_type), counts)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "curve_key": keys,
                    "tokens": counts,
                    "ids": binary_ids,
                }
            )

    keyed_df = select_id_and_text(documents).mapInArrow(
        encode_with_curve_keys,
        "doc_id bigint, curve_key bigint, tokens bigint, ids binary",
    )
    encoded_df = materialize_as_parquet(
        keyed_df.withColumn("serial", monotonically_increasing_id())
    )
    # Range-sort only these narrow rows. The token ids are shuffled once, in the join with their positions.
    narrow_df = encoded_df.selectExpr(
        "0 AS curve",
        "curve_key",
        "isnull(doc_id) AS unnamed",
        "doc_id",
        "serial",
        "tokens",
    )
    running_totals_df = with_running_totals(
        narrow_df, ["curve"], ["curve_key", "unnamed", "doc_id", "serial"], ["tokens"]
    )
    positions_df = running_totals_df.selectExpr(
        "serial", "tokens_through - tokens AS position"
    )
    use_hash_join = encoded_df.count() <= HASHED_POSITIONS * shuffle_partitions(
        documents.sparkSession
    )
    joined_df = encoded_df.join(
        positions_df.hint("shuffle_hash" if use_hash_join else "merge"), "serial"
    )
    split_documents = partial(_split_at_sequence_boundaries, length, np.dtype(id_type))
    return joined_df.select("doc_id", "curve_key", "position", "ids").mapInArrow(
        split_documents, _PIECE_SCHEMA
    )


def assemble_sequences(
    packed_df: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Combine segments into one row per sequence, with ``doc_ids``, ``offsets``, ``n_tokens`` and padded ``ids``.

    A sequence is padded to ``length`` unless its token count is a power of two. It has at most ``length`` segments.
    """
    agg_exprs = alias_exprs(
        parts="array_sort(collect_list(struct(offset, doc_id, ids)))",
        n_tokens="sum(length)",
    )
    padding_expr = f"repeat('{pad_id.to_bytes(4, 'little').hex()}', if(bit_count(n_tokens) = 1, 0, {length} - n_tokens))"
    sequences_df = packed_df.groupBy("sequence_id").agg(*agg_exprs)
    return sequences_df.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        "n_tokens",
        f"concat(aggregate(parts.ids, X'', (front, part) -> concat(front, part)), unhex({padding_expr})) AS ids",
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1 == 1
            swap_bits = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are a Gray code, so decode each by XOR with the previous decoded bit.
            keys = (keys << 1) | (((axis >> level) ^ keys) & 1)
    return keys


def _compute_grid_cells(
    ids: np.ndarray, counts: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Map each document to a grid cell by projecting its sqrt-scaled, L2-normalised hashed token counts."""
    buckets = (ids * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    bucket_counts = np.bincount(
        (parent_row_indices(counts) << _BUCKET_BITS) | buckets,
        minlength=len(counts) << _BUCKET_BITS,
    )
    # Round to integers so that sums are exact and a document's cell does not depend on its position in the batch.
    vectors = np.rint(16 * np.sqrt(bucket_counts)).reshape(len(counts), -1)
    points = (
        vectors @ projection / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    )
    grid_size = 1 << (_KEY_BITS // projection.shape[1])
    return np.minimum((np.tanh(points / 2) + 1) / 2 * grid_size, grid_size - 1).astype(
        np.int64
    )


def _split_at_sequence_boundaries(
    length: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for documents in chunk_batches(batches, "ids"):
        doc_starts = documents["position"].to_numpy()
        counts = byte_lengths(documents["ids"]) // id_type.itemsize
        doc_ends = doc_starts + counts
        segment_counts = (doc_ends - 1) // length - doc_starts // length + 1
        doc_idx = parent_row_indices(segment_counts)
        sequence_ids = doc_starts[doc_idx] // length + positions_in_row(segment_counts)
        starts = np.maximum(doc_starts[doc_idx], sequence_ids * length)
        ends = np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * length)
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"].take(doc_idx),
                "start": starts - doc_starts[doc_idx],
                "length": ends - starts,
                "doc_tokens": counts[doc_idx],
                "sequence_id": sequence_ids,
                "offset": starts % length,
                "curve_key": documents["curve_key"].take(doc_idx),
                "ids": as_binary(
                    raw_bytes(documents["ids"]).view(id_type).astype(ID_TYPE),
                    ends - starts,
                ),
            }
        )
