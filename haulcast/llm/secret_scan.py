"""Detect and redact credentials using only SQL functions, without shuffling document text.

Regex patterns detect secrets in known formats. In addition, every long run of key characters is tested for randomness
in its inferred encoding and flagged as a secret if it passes. The p-value cutoff is fitted on the whole corpus, per
encoding and length class, to keep the false discovery rate low.

A span is a struct of ``start``, ``rank``, ``kind`` and ``end``, with zero-based, end-exclusive code point offsets.

Edge cases: null or empty text has no spans, and long text is not truncated. Rows are scanned independently, so
duplicates get identical spans, and each distinct string counts once towards the cutoffs. Empty input produces the most
lenient cutoffs. Only the ``text`` column is read.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from haulcast.functions.expressions import array, double, text
from haulcast.llm.arrays import let, prefix_scan
from haulcast.llm.randomness import combined_p_value, infer_encoding

# Known secret formats: kind -> (regex, capture group holding the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"

_CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
_LENGTH_CLASSES = (20, 24, 32, 48, 64, 128)
# Candidate p-value cutoffs. The first has a 0.1% false negative rate on random strings.
_SIGNIFICANCE_LEVELS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2)
_TEXT_EXPR = "coalesce(string(text), '')"


@dataclass(frozen=True)
class SecretScanner:
    """Column expressions over ``text``. ``cutoffs`` holds a secret's minimum p-value per encoding and length class."""

    cutoffs: dict[str, float]

    def spans(self) -> Column:
        """Return all spans in each text, ordered by start and then kind; null or empty text has none.

        A pattern's span covers its full match. Spans of one pattern never overlap, but spans of different kinds may.
        A ``random`` span contained in a pattern's span is dropped.
        """
        return expr(self._spans(with_names=True))

    def redacted(self, placeholder: str = "[SECRET]") -> Column:
        """Replace each span or group of overlapping spans with one ``placeholder``; nulls are preserved.

        For assignments, only the value is redacted.
        """

        def slice_text(start: str, end: str) -> str:
            # Fixed-width UTF-32 allows slicing without scanning the text. Decoding drops the leading byte order mark.
            return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

        segment_expr = f"if(span.start < reach[i], '', concat({slice_text('reach[i]', 'span.start')}, {text(placeholder)}))"
        suffix_expr = slice_text("element_at(reach, -1)", "int(length(wide) div 4)")
        redacted_expr = let(
            f"concat(array_join(transform(secrets, (span, i) -> {segment_expr}), ''), {suffix_expr})",
            wide=f"encode({_TEXT_EXPR}, 'UTF-32')",
            reach=f"array_prepend({prefix_scan('secrets.end', 'greatest({}, {})'.format)}, 0)",
        )
        return expr(
            let(
                f"if(size(secrets) = 0, text, {redacted_expr})",
                secrets=self._spans(with_names=False),
            )
        )

    def _spans(self, with_names: bool) -> str:
        when_clauses = " ".join(
            f"WHEN '{stratum}' THEN {double(cutoff)}"
            for stratum, cutoff in self.cutoffs.items()
        )
        cutoff = (
            f"CASE candidate.stratum {when_clauses} ELSE {double(_SIGNIFICANCE_LEVELS[0])} END"
            if when_clauses
            else double(_SIGNIFICANCE_LEVELS[0])
        )
        random_candidates = f"filter({_extract_candidates()}, candidate -> candidate.p_value >= {cutoff})"
        random_spans = f"transform({random_candidates}, candidate -> {_span(RANDOM_KIND, 'candidate.start', 'candidate.end')})"
        return let(
            f"filter(found, (span, i) -> span.kind != '{RANDOM_KIND}' OR i = 0 OR covered[i - 1] < span.end)",
            found=f"sort_array(concat({', '.join(_pattern_spans(kind, with_names) for kind in PATTERNS)}, {random_spans}))",
            covered=prefix_scan("found.end", "greatest({}, {})".format),
        )


def fit_secret_scanner(
    documents: DataFrame, false_discovery_rate: float = 0.05
) -> SecretScanner:
    """Fit a cutoff per stratum (encoding and length class) from the p-values of all distinct candidates in the corpus.

    Shorter non-random strings pass the tests more easily, so each length class has its own cutoff. Strata missing from
    the corpus default to the most lenient one. Duplicate strings share a p-value and add no evidence, so they are
    deduplicated by hash; the strings themselves are not shuffled.
    """
    # inline_outer stops Spark from adding a filter for empty arrays, which would scan every text twice.
    candidates_df = documents.selectExpr(
        f"inline_outer({_extract_candidates()})"
    ).filter("stratum IS NOT NULL")
    distinct_df = candidates_df.select("stratum", "token_hash", "p_value").distinct()
    pass_counts_df = distinct_df.groupBy("stratum").agg(
        *(count_if(col("p_value") >= level) for level in _SIGNIFICANCE_LEVELS)
    )
    return SecretScanner(
        {
            stratum: _select_cutoff(counts, false_discovery_rate)
            for stratum, *counts in pass_counts_df.collect()
        }
    )


def _select_cutoff(pass_counts: Sequence[int], max_fdr: float) -> float:
    """Return the lowest significance level whose estimated false discovery rate is at most ``max_fdr``.

    Random strings have uniform p-values, and almost nothing else passes the highest level, so their number is estimated
    from that count, as in Storey's estimator. Two standard errors are added because false negatives are more costly.
    """
    max_level = _SIGNIFICANCE_LEVELS[-1]
    estimated_random_count = (
        pass_counts[-1] + 2 * math.sqrt(pass_counts[-1] * max_level) + 1
    ) / (1 - max_level)
    return next(
        level
        for level, count in zip(_SIGNIFICANCE_LEVELS, pass_counts)
        if estimated_random_count * (1 - level) >= (1 - max_fdr) * count
    )


def _transform_matches(pattern: str, transform_expr: str) -> str:
    """Apply ``transform_expr`` to every leftmost match in the text, exposed as ``hit.value`` and ``hit.end``."""
    gaps = f"slice(split({_TEXT_EXPR}, {text(pattern)}), 1, size(matches))"
    end_offsets = prefix_scan(
        f"zip_with({gaps}, matches, (gap, value) -> length(gap) + length(value))",
        "{} + {}".format,
    )
    match_structs = f"zip_with(matches, if(size(matches) = 0, array(), {end_offsets}), (value, i) -> struct(value AS value, i AS end))"
    return let(
        f"transform({match_structs}, hit -> {transform_expr})",
        matches=f"regexp_extract_all({_TEXT_EXPR}, {text(pattern)}, 0)",
    )


def _span(kind: str, start: str, end: str) -> str:
    return f"struct({start} AS start, {[*PATTERNS, RANDOM_KIND].index(kind)} AS rank, '{kind}' AS kind, {end} AS end)"


def _pattern_spans(kind: str, with_names: bool) -> str:
    pattern, group, min_length = PATTERNS[kind]
    secret_length = f"length(regexp_extract(hit.value, {text(pattern)}, {group}))"
    span = _span(
        kind,
        f"hit.end - {'length(hit.value)' if with_names else secret_length}",
        "hit.end",
    )
    return f"filter({_transform_matches(pattern, f'if({secret_length} >= {min_length}, {span}, NULL)')}, span -> span IS NOT NULL)"


def _extract_candidates() -> str:
    """Extract each long run of key characters; ``stratum`` and ``p_value`` are null if no encoding is inferred."""
    length_class = f"array_max(filter({array(map(str, _LENGTH_CLASSES))}, shortest -> shortest <= length(token)))"
    fields = (
        "hit.end - length(hit.value) AS start",
        "hit.end AS end",
        "xxhash64(token) AS token_hash",
        f"concat(encoding, ':', {length_class}) AS stratum",
        f"if(isnull(encoding), NULL, {combined_p_value('token', 'encoding')}) AS p_value",
    )
    token = "replace(hit.value, '=', '')"
    encoding = infer_encoding("token")
    return _transform_matches(
        _CANDIDATE_PATTERN,
        let(f"struct({', '.join(fields)})", token=token, encoding=encoding),
    )
