"""Near-duplicate detection with SimHash fingerprints and BK-trees.

Fingerprints are deduplicated before the search. Two fingerprints within Hamming distance ``radius`` match on at
least one of ``radius + 1`` bit bands, so each is assigned to one bucket per band, and oversized buckets are split
recursively by the same rule. Buckets are grouped into shards of bounded size, and each shard is indexed in a BK-tree
and queried with its own fingerprints. The search is exact: every matching pair shares at least one shard.

Edge cases: null and blank texts have fingerprint 0 and so form one group. Long texts are not truncated. A tied bit
vote resolves to 0. Duplicate rows share a group, and a row with a null id is the representative only if all ids in its
group are null. Empty input returns no rows. Other columns are ignored for matching and preserved by deduplication.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, lit, struct

from haulcast.functions.expressions import alias_exprs
from haulcast.llm.bk_tree import BkTree
from haulcast.llm.components import (
    connected_components,
    local_connected_components,
    salt_column,
    with_group_minimum,
)
from haulcast.llm.texts import (
    join_parts,
    row_offsets,
    map_texts_in_chunks,
    parent_row_indices,
    positions_in_row,
    split_words,
)
from haulcast.operators.joins import Lookup
from haulcast.runtime import (
    create_local_df,
    materialize,
    materialize_with_metrics,
    shuffle_partitions,
)

BUCKET_LIMIT = 4096
SHARD_SIZE = 1024
PROBES_PER_SEARCH = 256
BROADCAST_TREES = 256
BROADCAST_NODES = 1 << 20

_HASH_SEED = 42
# Composite row key: the two hashes identify a row, except that duplicate rows share a key.
_ROW_HASH_EXPRS = {
    "id_hash": "xxhash64(bigint(doc_id))",
    "text_hash": "xxhash64(string(text))",
}


def fingerprint(text: str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of each text. A bit is set if it is set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    words is a single shingle. Null and blank texts have fingerprint 0.
    """
    return map_texts_in_chunks(
        partial(_compute_fingerprints, shingle_words), text, "bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if they differ in at most ``radius`` bits, so all blank texts form one group.
    ``component_id`` is null only if all ids in the group are null.
    """
    grouped = _with_group_representatives(documents, shingle_words, radius)
    return grouped.selectExpr(
        "member.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row with the minimum ``doc_id`` per near-duplicate group, preserving all columns."""
    representatives = _with_group_representatives(
        documents, shingle_words, radius
    ).filter("member <=> leader")
    representative_keys = representatives.select(
        *(f"member.{name}" for name in _ROW_HASH_EXPRS)
    )
    rows = documents.select(
        struct("*").alias("document"), *alias_exprs(**_ROW_HASH_EXPRS)
    ).dropDuplicates(list(_ROW_HASH_EXPRS))
    return rows.join(
        representative_keys.hint("merge"), list(_ROW_HASH_EXPRS), "semi"
    ).select("document.*")


def build_fingerprint_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return ``node``, ``other`` edges with the same connected components as all fingerprint pairs within ``radius``."""
    if not 0 <= radius < math.log2(BUCKET_LIMIT):
        raise ValueError(
            f"radius must be at least 0 and below {math.log2(BUCKET_LIMIT):g}"
        )
    spark = fingerprints.sparkSession
    bucketed, row_count = _bucket_fingerprints(
        fingerprints.select("fingerprint").distinct(), radius
    )
    num_shards = max(math.ceil(row_count / SHARD_SIZE), 1)
    shards = bucketed.groupBy(*alias_exprs(shard=f"pmod(bucket, {num_shards})")).agg(
        *alias_exprs(nodes="collect_set(fingerprint)")
    )
    trees = materialize(
        shards.mapInArrow(
            _build_trees, "shard bigint, nodes array<bigint>, edges array<bigint>"
        )
    )

    # Dense clusters of near-duplicates produce large, slow trees. To reduce skew, broadcast the largest quarter of
    # the trees, up to fixed limits, and distribute their probes across tasks. Search the rest in their own partitions.
    by_size = trees.selectExpr("shard", "size(nodes) AS size").orderBy(
        desc("size"), "shard"
    )
    largest = by_size.take(min(num_shards // 4, BROADCAST_TREES))
    cumulative_sizes = accumulate(tree.size for tree in largest)
    broadcast_sizes = {
        tree.shard: tree.size
        for tree, total in zip(largest, cumulative_sizes)
        if total <= BROADCAST_NODES
    }
    probe_starts = (
        (shard, start)
        for shard, size in broadcast_sizes.items()
        for start in range(0, size, PROBES_PER_SEARCH)
    )
    probes = create_local_df(spark, probe_starts, "shard bigint, first int").withColumn(
        "count", lit(PROBES_PER_SEARCH)
    )
    is_broadcast = col("shard").isin(list(broadcast_sizes))
    num_partitions = min(shuffle_partitions(spark), max(len(broadcast_sizes), 1))
    broadcast_searches = probes.repartition(num_partitions).join(
        broadcast(trees.filter(is_broadcast)), "shard"
    )
    local_searches = trees.filter(~is_broadcast).selectExpr(
        "*", "0 AS first", "size(nodes) AS count"
    )
    searches = broadcast_searches.unionByName(local_searches).select(
        "nodes", "edges", "first", "count"
    )
    return searches.mapInArrow(
        partial(_search_trees, radius), "node bigint, other bigint"
    )


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``fingerprint``, its key as ``member``, and the minimum key in its group as ``leader``."""
    member = struct(
        *alias_exprs(
            unnamed="isnull(doc_id)", doc_id="bigint(doc_id)", **_ROW_HASH_EXPRS
        )
    ).alias("member")
    rows = materialize(
        documents.select(
            member, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    roots = connected_components(
        materialize(build_fingerprint_edges(rows, radius))
    ).withColumnRenamed("node", "fingerprint")
    salted = rows.withColumn("slot", salt_column(rows, "member"))
    partial_minimums = salted.groupBy("fingerprint", "slot").agg(
        *alias_exprs(first="min(member)")
    )
    with_roots = partial_minimums.join(roots.hint("merge"), "fingerprint", "left")
    representatives = with_group_minimum(
        with_roots.withColumn("root", coalesce("root", "fingerprint")),
        "root",
        "first",
        "leader",
    )
    return salted.join(representatives.hint("merge"), ["fingerprint", "slot"]).select(
        "fingerprint", "member", "leader"
    )


def _bucket_fingerprints(
    distinct_fingerprints: DataFrame, radius: int
) -> tuple[DataFrame, int]:
    """Return buckets of at most ``BUCKET_LIMIT`` that co-locate every pair within ``radius``, and the total row count."""
    num_bands = radius + 1
    bucket_expr = "explode(transform(masks, (mask, part) -> xxhash64(bucket, part, fingerprint & mask))) AS bucket"
    band_bits_expr = f"filter(filter(sequence(0, 63), i -> bit_get(varying, i) = 1), (i, turn) -> turn % {num_bands} = part)"
    masks_expr = f"transform(sequence(0, {radius}), part -> aggregate({band_bits_expr}, 0L, (mask, i) -> mask | shiftleft(1L, i)))"

    initial_masks = np.array(
        [
            sum(1 << bit for bit in range(band, 64, num_bands))
            for band in range(num_bands)
        ],
        np.uint64,
    )
    masked = distinct_fingerprints.withColumns(
        {"bucket": lit(0), "masks": lit(initial_masks.view(np.int64).tolist())}
    )
    while True:
        bucketed, metrics = materialize_with_metrics(
            masked.selectExpr("fingerprint", bucket_expr), size="count(*)"
        )
        bucket_aggs = alias_exprs(
            size="count(*)", varying="bit_or(fingerprint) ^ bit_and(fingerprint)"
        )
        oversized = (
            bucketed.groupBy("bucket")
            .agg(*bucket_aggs)
            .filter(f"size > {BUCKET_LIMIT}")
        )
        splits = Lookup.of(oversized.selectExpr("bucket", f"{masks_expr} AS masks"))
        if splits.is_empty:
            return bucketed, metrics["size"]
        masked = splits.join(bucketed, ["bucket"]).withColumn(
            "masks", expr("coalesce(masks, array(0L))")
        )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, fingerprints in zip(
            batch["shard"].to_pylist(), batch["nodes"], strict=True
        ):
            tree = BkTree.build(np.sort(fingerprints.values.to_numpy()).view(np.uint64))
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "nodes": [tree.values.view(np.int64)],
                    "edges": [tree.edges],
                }
            )


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Probe each tree with a range of its own nodes, yielding at most one edge per node instead of all pairs."""
    for values, edges, offset, count in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        signed = values.values.to_numpy()
        tree = BkTree(signed.view(np.uint64), edges.values.to_numpy())
        nodes = np.arange(len(signed))
        roots = nodes
        for start in range(
            offset.as_py(), offset.as_py() + count.as_py(), PROBES_PER_SEARCH
        ):
            probe, match = tree.within(
                tree.values[start : start + PROBES_PER_SEARCH], radius
            )
            roots = local_connected_components(
                len(nodes), roots[start + probe], roots[match]
            )[roots]
        yield pa.record_batch(
            {"node": signed[roots != nodes], "other": signed[roots[roots != nodes]]}
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, counts = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(counts - shingle_words + 1, np.minimum(counts, 1))
    row_indices = parent_row_indices(shingle_counts)
    starts = row_offsets(counts)[row_indices] + positions_in_row(shingle_counts)
    sizes = np.minimum(counts, shingle_words)[row_indices]
    shingles = join_parts(
        words.take(np.repeat(starts, sizes) + positions_in_row(sizes)), sizes, " "
    ).cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles.to_numpy(False), repeat(_HASH_SEED)),
        "<u8",
        len(row_indices),
    )
    # Building a histogram for each of the eight bytes is much cheaper than counting 64 bits individually.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    votes = [
        np.bincount(row_indices << 8 | byte, minlength=len(texts) << 8).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
