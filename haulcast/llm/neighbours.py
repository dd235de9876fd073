"""Maximum inner product search over randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector is centred on the corpus mean, randomly rotated and quantized to its sign bits. With a scale factor, these
bits give an unbiased estimate of any inner product, and a second scalar bounds the error. A vector is scored exactly
only if its upper bound reaches the query's top exact scores, so there is no candidate list size to tune.

Edge cases: rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or non-finite
value. Rows are deduplicated by id, and ties go to the smaller id. An empty index or query set returns no rows. Other
columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData

from haulcast.functions.expressions import alias_exprs
from haulcast.llm.blocks import group_by_block
from haulcast.llm.texts import (
    as_binary,
    parent_row_indices,
    positions_in_row,
    raw_bytes,
)
from haulcast.operators.matrices import aggregate_batches
from haulcast.runtime import materialize, materialize_with_metrics

BLOCK_VALUES = 1 << 23
MIN_BLOCKS = 8
_PAIRS_PER_BATCH = 1 << 21
_CACHED_VALUES = 1 << 15
_TINY = np.finfo(float).tiny
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class OneBitIndex:
    """All valid vectors with their ``code``, ``scale`` and ``error``; ``basis`` holds the centroid and rotation."""

    rows: DataFrame
    size: int
    bits: int
    basis: Broadcast

    def search(
        self, queries: DataFrame, neighbours: int = 20, confidence: float = 3.0
    ) -> DataFrame:
        """Return the top ``neighbours`` by inner product per query (``vec_id``, ``embedding``), excluding its own id.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller id.
        Invalid queries return no rows. The error bound is ``confidence`` standard errors wide. Each pair of a query
        block and an index block is processed as one tile of bounded size.
        """
        valid_queries_df, metrics = materialize_with_metrics(
            _clean_embeddings(queries), size="count(*)"
        )
        rows_per_block = max(BLOCK_VALUES // self.bits, 1)
        index_blocks = max(math.ceil(self.size / rows_per_block), MIN_BLOCKS)
        query_blocks = max(math.ceil(metrics["size"] / rows_per_block), 1)

        def replicate_to_tiles(
            df: DataFrame, start_expr: str, num_tiles: int, step: int
        ) -> GroupedData:
            tile_expr = f"explode(sequence(int({start_expr}), int({start_expr}) + {(num_tiles - 1) * step}, {step})) AS tile"
            return group_by_block(
                df.selectExpr("*", tile_expr), "tile", index_blocks * query_blocks
            )

        index_tiles = replicate_to_tiles(
            self.rows,
            f"pmod(xxhash64(vec_id), {index_blocks}) * {query_blocks}",
            query_blocks,
            1,
        )
        query_tiles = replicate_to_tiles(
            valid_queries_df,
            f"pmod(xxhash64(vec_id), {query_blocks})",
            index_blocks,
            query_blocks,
        )
        search_tile = partial(_search_tile, self.basis, neighbours, confidence)
        candidates_df = index_tiles.cogroup(query_tiles).applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return candidates_df.selectExpr(
            "query_id", rank_expr, "vec_id", "score"
        ).filter(f"rank <= {neighbours}")


def build_index(
    embeddings: DataFrame, min_bits: int = 256, seed: int = 42
) -> OneBitIndex:
    """Index the valid (``vec_id``, ``embedding``) rows, using one bit per dimension and at least ``min_bits`` bits.

    A row is invalid if its id or vector is null, or the vector is zero or has a null or non-finite component. Rows
    are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    vectors_df, metrics = materialize_with_metrics(
        _clean_embeddings(embeddings), size="count(*)", width="max(size(embedding))"
    )
    width = metrics["width"] or 1
    sums = aggregate_batches(
        vectors_df,
        lambda batch: (_to_padded_matrix(batch["embedding"], width).sum(axis=0),),
    )
    centroid = sums[0] / metrics["size"] if sums else np.zeros(width)
    bits = 8 * math.ceil(max(width, min_bits) / 8)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, width))
    ).Q.T
    basis = embeddings.sparkSession.sparkContext.broadcast((centroid, rotation))
    schema = "vec_id bigint, embedding array<double>, code binary, scale double, error double"
    return OneBitIndex(
        materialize(vectors_df.mapInArrow(partial(_quantize, basis), schema)),
        metrics["size"],
        bits,
        basis,
    )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    typed_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.groupBy("vec_id").agg(*alias_exprs(embedding="min(embedding)"))


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width``. Extra components would only multiply zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width)))
    matrix[parent_row_indices(sizes), positions_in_row(sizes)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _quantize(
    basis: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroid, rotation = basis.value
    bits = rotation.shape[1]
    for batch in batches:
        rotated = (
            _to_padded_matrix(batch["embedding"], len(centroid)) - centroid
        ) @ rotation
        norms = np.linalg.norm(rotated, axis=1)
        # Cosine similarity between each vector and its signs. A vector at the centroid has no direction and zero error.
        cosines = np.divide(
            np.abs(rotated).sum(axis=1),
            norms * bits**0.5,
            np.ones(len(batch)),
            where=norms > 0,
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "code": as_binary(
                    np.packbits(rotated > 0), np.full(len(batch), bits // 8)
                ),
                "scale": norms / cosines / bits**0.5,
                "error": norms
                / cosines
                * np.sqrt(np.maximum(1 - cosines**2, 0) / (bits - 1)),
            }
        )


def _search_tile(
    basis: Broadcast,
    neighbours: int,
    confidence: float,
    index: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    if not len(index) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    centroid, rotation = basis.value
    # Ties go to the smaller id, so further duplicates never rank. Keep one extra in case one is the query itself.
    index = _limit_duplicate_vectors(index, len(centroid), neighbours + 1)
    ids = index["vec_id"].to_numpy()
    vectors = _to_padded_matrix(index["embedding"], len(centroid))
    # Add a small tolerance so that rounding errors cannot break ties.
    margins = confidence * index["error"].to_numpy() + 1e-5 * (
        np.linalg.norm(vectors, axis=1) + np.linalg.norm(centroid)
    )
    # Bounds omit the query's norm and its inner product with the centroid. Rescale them to fit in float32.
    bound_scale = max(margins.max(), _TINY)
    codes = (
        2
        * np.unpackbits(raw_bytes(index["code"].combine_chunks()))
        .reshape(len(ids), -1)
        .astype(np.float32)
        - 1
    )
    codes *= index["scale"].to_numpy()[:, None] / bound_scale

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = _to_padded_matrix(batch["embedding"], len(centroid))
        query_norms = np.maximum(np.linalg.norm(query_vectors, axis=1), _TINY)
        upper_bounds = (query_vectors / query_norms[:, None] @ rotation).astype(
            np.float32
        ) @ codes.T
        upper_bounds += (margins / bound_scale).astype(np.float32)

        def rerank_candidates(
            thresholds: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Score pairs whose bound meets the query's threshold; return the top-k query indices, ids and scores."""
            query_idx, vector_idx = np.divmod(
                np.flatnonzero(upper_bounds >= thresholds.astype(np.float32)[:, None]),
                len(ids),
            )
            not_self_match = query_ids[query_idx] != ids[vector_idx]
            query_idx = query_idx[not_self_match]
            vector_idx = vector_idx[not_self_match]
            scores = _inner_products(query_vectors, vectors, query_idx, vector_idx)
            top_k = np.lexsort((ids[vector_idx], -scores, query_idx))[
                positions_in_row(np.bincount(query_idx)) < neighbours
            ]
            return query_idx[top_k], ids[vector_idx[top_k]], scores[top_k]

        # Score the pairs with the highest bounds first. Their k-th best score sets the pruning threshold for the rest.
        cutoff_idx = max(len(ids) - 2 * neighbours - 1, 0)
        thresholds = np.partition(upper_bounds, cutoff_idx, axis=1)[
            :, cutoff_idx
        ].astype(float)
        query_idx, _, scores = rerank_candidates(thresholds)
        np.minimum.at(
            thresholds,
            query_idx,
            (scores - (query_vectors @ centroid)[query_idx])
            / query_norms[query_idx]
            / bound_scale,
        )
        query_idx, neighbour_ids, scores = rerank_candidates(thresholds)
        return pa.record_batch(
            [query_ids[query_idx], neighbour_ids, scores], schema=_RESULT_SCHEMA
        )

    return pa.Table.from_batches(
        map(search_batch, queries.to_batches(max(_PAIRS_PER_BATCH // len(ids), 1))),
        _RESULT_SCHEMA,
    )


def _limit_duplicate_vectors(index: pa.Table, width: int, copies: int) -> pa.Table:
    """Keep the ``copies`` rows with the smallest ids from each group of identical vectors."""
    vectors = as_binary(
        _to_padded_matrix(index["embedding"], width).ravel(), np.full(len(index), width)
    )
    group_ids = vectors.dictionary_encode().indices.to_numpy()
    sort_order = np.lexsort((index["vec_id"].to_numpy(), group_ids))
    return index.take(sort_order[positions_in_row(np.bincount(group_ids)) < copies])


def _inner_products(
    points: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute each pair's exact score. Unlike matmul, this sums in a fixed order, so identical vectors tie exactly."""
    scores = np.empty(len(query_idx))
    chunk_size = max(_CACHED_VALUES // vectors.shape[1], 1)
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_idx), chunk_size)
    ):
        scores[chunk] = (points[query_idx[chunk]] * vectors[vector_idx[chunk]]).sum(
            axis=1
        )
    return scores
