"""Training and scoring for count-based language models of any size.

The count table grows with the corpus, so it cannot be broadcast, and a per-token join would shuffle many times the
corpus size. Instead, the most frequent rows (the head) are broadcast, up to a fixed byte limit. Documents are
partitioned into blocks, and each block joins only its distinct rare keys against the remaining rows (the tail).
This avoids shuffling hot keys without pruning the model.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulcast.functions.expressions import alias_exprs
from haulcast.llm.blocks import group_by_block
from haulcast.llm.corpus import select_id_and_text
from haulcast.llm.texts import chunk_batches
from haulcast.operators.joins import estimate_row_bytes
from haulcast.operators.matrices import rebatch_to_tables
from haulcast.runtime import shuffle_partitions

BLOCK_BYTES = 24 << 20
HEAD_BYTES = 32 << 20
_COMBINED_KEYS = 1 << 20


@dataclass(frozen=True)
class CountModel:
    """A materialized count table and the functions that score texts against it.

    ``table`` has its key as the first column and a ``count`` column. ``keys_of`` extracts lookup keys from a batch of
    texts. ``score`` takes those texts and a table containing all their model rows, and returns the ``columns``.
    """

    table: DataFrame
    keys_of: Callable[[pa.Array], pa.Array]
    score: Callable[[pa.Array, pa.Table], dict[str, np.ndarray]]
    columns: str


def count_keys(
    documents: DataFrame,
    key_fn: Callable[[pa.Array], pa.Array],
    key: str,
    key_type: str,
) -> DataFrame:
    """Count occurrences of each key across all texts, with map-side aggregation before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (
            pa.RecordBatch.from_struct_array(key_fn(chunk["text"]).value_counts())
            for chunk in chunk_batches(batches)
        )
        for table in rebatch_to_tables(counts, _COMBINED_KEYS):
            sums = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from sums.select(["values", "counts_sum"]).rename_columns(
                [key, "count"]
            ).to_batches(1 << 16)

    partial_counts = (
        select_id_and_text(documents)
        .select("text")
        .mapInArrow(count_partition, f"{key} {key_type}, count bigint")
    )
    return partial_counts.groupBy(key).agg(*alias_exprs(count="sum(count)"))


def score_documents(documents: DataFrame, *models: CountModel) -> DataFrame:
    """Return each row's ``doc_id`` and every model's output columns, shuffling the texts once for all models."""
    texts = select_id_and_text(documents)
    total_bytes = texts.selectExpr(
        "coalesce(sum(octet_length(text) + 16L), 0)"
    ).first()[0]
    parallelism = min(
        documents.sparkSession.sparkContext.defaultParallelism,
        shuffle_partitions(documents.sparkSession),
    )
    num_blocks = max(math.ceil(total_bytes / BLOCK_BYTES), parallelism)
    # Hash the input partition ID too, to spread duplicate rows across blocks; it is stable across task retries.
    blocks_df = texts.withColumn(
        "block",
        expr(f"int(pmod(xxhash64(doc_id, text, spark_partition_id()), {num_blocks}))"),
    )
    text_blocks = group_by_block(blocks_df, "block", num_blocks)

    scorers, tail_lookups = [], []
    for model in models:
        head, tail = _split(model.table)
        key = tail.schema[0]
        extract_rare_keys = _make_rare_key_extractor(model.keys_of, head)
        rare_keys = text_blocks.applyInArrow(
            extract_rare_keys, f"block int, {key.name} {key.dataType.simpleString()}"
        )
        tail_lookups.append(rare_keys.join(tail.hint("merge"), key.name))
        scorers.append((model.score, head))
    lookup_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tail_lookups,
    )
    schema = ", ".join(["doc_id bigint", *(model.columns for model in models)])
    cogrouped = text_blocks.cogroup(group_by_block(lookup_df, "block", num_blocks))
    return cogrouped.applyInArrow(partial(_score_block, scorers), schema)


def _split(table: DataFrame) -> tuple[Broadcast, DataFrame]:
    """Split the table into a broadcast head (the most frequent rows that fit in ``HEAD_BYTES``) and the tail."""
    tier = "int(4 * log2(count))"
    sizes = sorted(
        table.groupBy(expr(tier))
        .agg(expr(f"sum({estimate_row_bytes(table.schema)})"))
        .collect(),
        reverse=True,
    )
    running_totals = accumulate(size for _, size in sizes)
    cutoff_tier = next(
        (
            tier_id
            for (tier_id, _), total in zip(sizes, running_totals)
            if total > HEAD_BYTES
        ),
        -1,
    )
    head = table.filter(f"{tier} > {cutoff_tier}").toArrow().combine_chunks()
    return table.sparkSession.sparkContext.broadcast(head), table.filter(
        f"{tier} <= {cutoff_tier}"
    )


def _make_rare_key_extractor(
    key_fn: Callable[[pa.Array], pa.Array], head: Broadcast
) -> Callable[[pa.Table], pa.Table]:
    def extract_rare_keys(block: pa.Table) -> pa.Table:
        keys = pa.chunked_array(
            [
                key_fn(chunk["text"]).unique()
                for chunk in chunk_batches(block.to_batches())
            ]
        ).unique()
        rare_keys = keys.filter(pc.invert(pc.is_in(keys, head.value.column(0))))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(rare_keys)),
                head.value.column_names[0]: rare_keys,
            }
        )

    return extract_rare_keys


def _score_block(
    readers: list[tuple[Callable, Broadcast]], block: pa.Table, replies: pa.Table
) -> pa.Table:
    columns = {"doc_id": block["doc_id"]}
    for score_fn, head in readers:
        column_names = head.value.column_names
        tail_rows = replies.select(column_names).filter(
            replies[column_names[0]].is_valid()
        )
        model_rows = pa.concat_tables(
            [head.value, tail_rows], promote_options="default"
        ).combine_chunks()
        chunk_scores = [
            score_fn(chunk["text"], model_rows)
            for chunk in chunk_batches(block.to_batches())
        ]
        columns |= {
            name: np.concatenate([scores[name] for scores in chunk_scores])
            for name in chunk_scores[0]
        }
    return pa.table(columns)
