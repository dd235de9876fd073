import math
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from haulcast.llm import count_models
from haulcast.llm.count_models import score_documents
from haulcast.llm.ppm import fit_ppm
from haulcast.llm.unigrams import fit_unigrams
from tests.llm.made_up import create_corpus_df, document, is_junk, make_corpus


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def context_byte_pairs(text, order):
    padded = b"\n" * order + b" ".join(words(text)) + b"\n"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_ppm(texts, order):
    """Return a reference PPM function for P(byte | context), using stepwise escapes and an explicit exclusion set."""
    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for text in texts for pair in context_byte_pairs(text, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1

    @cache
    def probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for byte_counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            if byte in byte_counts:
                return escape_prob * byte_counts[byte] / total
            escape_prob, excluded = escape_prob * len(
                byte_counts
            ) / total, excluded | set(byte_counts)
        return escape_prob / (256 - len(excluded))

    return probability


@pytest.mark.parametrize(
    ("order", "head_bytes"), [(4, 1 << 30), (4, 5000), (0, 0), (6, 100_000)]
)
def test_scores_match_reference_models_regardless_of_broadcast_size(
    spark, odd_documents, odd_rows, monkeypatch, tight_limits, order, head_bytes
):
    for name, value in {
        "HEAD_BYTES": head_bytes,
        "BLOCK_BYTES": 50_000,
        "_COMBINED_KEYS": 2000,
    }.items():
        monkeypatch.setattr(count_models, name, value)
    rows = [row for row in odd_rows if (row["doc_id"] or 0) % 2 == 0]
    train_df = create_corpus_df(spark, rows)
    probability = reference_ppm([row["text"] for row in rows], order)
    counts = Counter(token for row in rows for token in [*words(row["text"]), None])
    total = counts.total()
    assert sum(
        probability(b"ing th"[6 - order :], byte) for byte in range(256)
    ) == pytest.approx(1)

    def compute_expected(row):
        freqs = [counts[token] for token in [*words(row["text"]), None]]
        pairs = context_byte_pairs(row["text"], order)
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        ppm_score = sum(math.log10(probability(*pair)) for pair in pairs)
        return (
            row["doc_id"],
            len(freqs),
            sum(map(bool, freqs)),
            total,
            unigram_score,
            ppm_score,
            -ppm_score / math.log10(2) / len(pairs),
        )

    scored = score_documents(
        odd_documents, fit_unigrams(train_df), fit_ppm(train_df, order)
    ).collect()
    sorted_results = (
        sorted(results, key=lambda row: repr(row[:3]))
        for results in (scored, map(compute_expected, odd_rows))
    )
    for actual, expected in zip(*sorted_results, strict=True):
        assert actual.doc_id == expected[0] and actual[1:] == pytest.approx(
            expected[1:], rel=1e-9
        )


def test_held_out_prose_has_lower_bits_per_byte_than_reversed_prose(spark):
    rows = [row for row in make_corpus(150) if not is_junk(row["doc_id"])]
    held_out_rows = rows[100:] + [
        document(-row["doc_id"], row["text"][::-1]) for row in rows[100:]
    ]
    scored = score_documents(
        create_corpus_df(spark, held_out_rows),
        fit_ppm(create_corpus_df(spark, rows[:100])),
    )
    bits_per_byte = dict(scored.select("doc_id", "bits_per_byte").collect())
    assert all(
        2 * bits_per_byte[row["doc_id"]] < bits_per_byte[-row["doc_id"]]
        for row in rows[100:]
    )


def test_handles_empty_training_and_scoring_inputs(spark, no_documents):
    models = fit_unigrams(no_documents), fit_ppm(no_documents)
    (row,) = score_documents(
        create_corpus_df(spark, [document(1, "Two  words")]), *models
    ).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0, -10 * math.log10(256), 8))
    assert score_documents(no_documents, *models).collect() == []
