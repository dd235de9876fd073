"""Quality rules with adaptive thresholds per language and source.

Metrics are computed for every document and summarised in mergeable quantile sketches. A document is rejected if a
metric falls far outside the interquartile range (IQR) of its group. German text or a code forum is therefore compared
with its own baseline, and a group without outliers loses no documents.

A sketch is a table of counts in logarithmic buckets (DDSketch). Sketches merge by summing counts, so sketches of
partitions, sources or whole crawls can be combined in any order with the same result.

Edge cases: null, empty or blank text has all counts 0 and fails the ``no_words`` rule; long text is not truncated.
A null language or source forms its own group, null ids are preserved, and duplicate rows are each counted. Empty input
produces no rows. Other columns are ignored.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulcast.functions.expressions import array, double, alias_exprs
from haulcast.llm.corpus import select_id_and_text
from haulcast.llm.texts import (
    byte_lengths,
    parent_row_indices,
    chunk_batches,
    raw_bytes,
    row_sums,
    split_words,
)
from haulcast.operators.joins import Lookup
from haulcast.runtime import materialize

GROUP_KEYS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5


class QualityRule(NamedTuple):
    """An outlier rule on one metric. ``least_spread`` is a floor on the IQR, for when the quartiles nearly coincide."""

    measure: str
    least_spread: float
    two_sided: bool = False


RULES = {
    "word_length": QualityRule("try_divide(word_chars, n_words)", 0.3, two_sided=True),
    "symbols": QualityRule("try_divide(n_symbols, n_words)", 0.03),
    "capitals": QualityRule("try_divide(n_capitals, word_chars)", 0.03),
    "repeated_lines": QualityRule("try_divide(n_dup_lines, n_lines)", 0.1),
    "repeated_words": QualityRule("try_divide(n_repeat_words, n_words)", 0.1),
}
_METRIC_EXPRS = {"words": "double(n_words)"} | {
    name: rule.measure for name, rule in RULES.items()
}
# Buckets are 1% wide, so quantiles have at most 0.5% relative error. Zero gets its own bucket below all others.
_BUCKET_WIDTH = math.log(1.01)
_ZERO_BUCKET = -100_000


def compute_document_stats(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and ``COUNT_COLUMNS`` per document; counts are 0 for null or empty text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any 5-gram that occurs more than once in the text.
    """

    def compute_batch_stats(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {name: batch[name] for name in ("doc_id", *GROUP_KEYS)}
            | _compute_text_stats(batch["text"])
        )

    schema = f"doc_id bigint, lang string, source string, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}"
    return select_id_and_text(documents, GROUP_KEYS).mapInArrow(
        lambda batches: map(compute_batch_stats, chunk_batches(batches)), schema
    )


def build_metric_sketches(stats_df: DataFrame) -> DataFrame:
    """Build sketches of non-blank documents: a ``documents`` count per language, source, ``measure`` and ``bucket``."""
    stack_args = ", ".join(
        f"'{name}', {metric_expr}" for name, metric_expr in _METRIC_EXPRS.items()
    )
    unpivoted_df = stats_df.filter("n_words > 0").selectExpr(
        *GROUP_KEYS, f"stack({len(_METRIC_EXPRS)}, {stack_args}) AS (measure, value)"
    )
    bucket_expr = f"coalesce(int(rint(ln(value) / {double(_BUCKET_WIDTH)})), {_ZERO_BUCKET}) AS bucket"
    return merge_sketches(
        unpivoted_df.selectExpr(*GROUP_KEYS, "measure", bucket_expr, "1 AS documents"),
        GROUP_KEYS,
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial or finer-grained sketches into one sketch per metric and ``keys`` group."""
    return sketches.groupBy(*keys, "measure", "bucket").agg(
        *alias_exprs(documents="sum(documents)")
    )


@dataclass(frozen=True)
class QualityLimits:
    """Quartiles of each metric at three levels: per language and source, per language, and corpus-wide."""

    by_source: Lookup
    by_language: Lookup
    overall: dict[str, list[float]]

    def judge(self, stats_df: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
        """Add ``broken_rules``, which is empty for passing documents and ``['no_words']`` for blank ones.

        Each threshold is ``iqr_multiplier`` IQRs beyond its quartile; a value equal to the threshold passes. Short
        texts have higher variance, so below the group's median length the margin scales like the standard error of a mean.
        """
        joined_df = self.by_source.select(*GROUP_KEYS, "quartiles AS _own").join(
            stats_df, GROUP_KEYS, nulls_match=True
        )
        joined_df = self.by_language.select("lang", "quartiles AS _wider").join(
            joined_df, ["lang"], nulls_match=True
        )
        overall_entries = ", ".join(
            f"'{name}', {array(map(double, self.overall.get(name, [None] * 3)))}"
            for name in _METRIC_EXPRS
        )
        violation_exprs = ["if(n_words = 0, 'no_words', NULL)"]
        for name, rule in RULES.items():
            q1 = f"_quartiles['{name}'][0]"
            q3 = f"_quartiles['{name}'][2]"
            length_factor = (
                "sqrt(greatest(try_divide(_quartiles['words'][1], n_words), 1))"
            )
            margin = f"{double(iqr_multiplier)} * greatest({q3} - {q1}, {double(rule.least_spread)}) * {length_factor}"
            lower_bound_check = (
                f" OR {rule.measure} < {q1} - {margin}" if rule.two_sided else ""
            )
            violation_exprs.append(
                f"if({rule.measure} > {q3} + {margin}{lower_bound_check}, '{name}', NULL)"
            )
        return joined_df.selectExpr(
            "*", f"coalesce(_own, _wider, map({overall_entries})) AS _quartiles"
        ).selectExpr(
            *stats_df.columns,
            f"array_compact({array(violation_exprs)}) AS broken_rules",
        )


def fit_quality_limits(sketches: DataFrame, min_documents: int = 50) -> QualityLimits:
    """Estimate quartiles from the sketches. A null language or source is treated as a regular group.

    A group with fewer than ``min_documents`` falls back to its language, or to the corpus if that is also too small.
    """
    materialized_df = materialize(sketches)
    by_source, by_language = (
        Lookup.of(_estimate_quartiles(materialized_df, keys, min_documents))
        for keys in (GROUP_KEYS, ["lang"])
    )
    return QualityLimits(
        by_source,
        by_language,
        _estimate_quartiles(materialized_df, [], 1).first().quartiles,
    )


def _estimate_quartiles(
    sketches: DataFrame, keys: Sequence[str], min_documents: int
) -> DataFrame:
    """Return a map of each metric to its three quartiles per group. A sketch has at most a few thousand buckets."""

    def quantile_expr(probability: float) -> str:
        merge_expr = f"if(so_far.seen >= {probability} * total, so_far, struct(so_far.seen + item.documents AS seen, item.bucket))"
        bucket_expr = f"aggregate(buckets, struct(0L AS seen, 0 AS bucket), (so_far, item) -> {merge_expr}).bucket"
        return f"exp({bucket_expr} * {double(_BUCKET_WIDTH)})"

    agg_exprs = alias_exprs(
        buckets="sort_array(collect_list(struct(bucket, documents)))",
        total="sum(documents)",
    )
    histograms_df = (
        merge_sketches(sketches, keys).groupBy(*keys, "measure").agg(*agg_exprs)
    )
    entry_expr = (
        f"struct(measure, {array(map(quantile_expr, (0.25, 0.5, 0.75)))}) AS entry"
    )
    entries_df = histograms_df.filter(f"total >= {min_documents}").selectExpr(
        *keys, entry_expr
    )
    return entries_df.groupBy(*keys).agg(
        *alias_exprs(quartiles="map_from_entries(collect_list(entry))")
    )


def _compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words, n_words = split_words(texts)
    text_bytes = raw_bytes(texts)
    n_bytes = byte_lengths(texts)
    lines = pc.split_pattern(texts, "\n")
    has_word = byte_lengths(pc.ascii_ltrim_whitespace(lines.flatten())) > 0
    line_row_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    _, first_occurrences = np.unique(
        _dictionary_encode_pairs(
            line_row_indices, _dictionary_encode(lines.flatten())[has_word]
        ),
        return_index=True,
    )
    n_lines = np.bincount(line_row_indices, minlength=len(texts))
    return {
        "n_words": n_words,
        "word_chars": row_sums(pc.utf8_length(words).to_numpy(), n_words),
        "n_symbols": row_sums(
            np.logical_or.reduce([text_bytes == symbol for symbol in SYMBOLS]), n_bytes
        ),
        "n_dup_lines": n_lines
        - np.bincount(line_row_indices[first_occurrences], minlength=len(texts)),
        "n_repeat_words": row_sums(
            _in_repeated_window(_dictionary_encode(words), parent_row_indices(n_words)),
            n_words,
        ),
        "n_lines": n_lines,
        "n_capitals": row_sums(
            (text_bytes >= ord("A")) & (text_bytes <= ord("Z")), n_bytes
        ),
    }


def _in_repeated_window(word_ids: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Flag the words covered by an n-gram that repeats within its text. Only repeated prefixes are extended."""
    starts = np.flatnonzero(
        row_indices[: 1 - WINDOW_WORDS] == row_indices[WINDOW_WORDS - 1 :]
    )
    ngram_ids = row_indices[starts]
    for offset in range(WINDOW_WORDS):
        ngram_ids = _dictionary_encode_pairs(ngram_ids, word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return is_covered


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one code per distinct value."""
    return values.dictionary_encode().indices.to_numpy()


def _dictionary_encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _dictionary_encode(pa.array((left.astype(np.int64) << 32) | right))
