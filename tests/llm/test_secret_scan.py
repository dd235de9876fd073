"""All keys and passwords here are made up for the tests, most of them by a seeded random generator."""

import math
import random
import re

import numpy as np
import pytest

from corpus_pipeline import redact_secrets
from haulcast.llm.randomness import (
    ALPHABETS,
    randomness_p_values,
    combined_p_value,
    infer_encoding,
)
from haulcast.llm.secret_scan import SecretScanner, fit_secret_scanner
from haulcast.runtime import create_local_df
from tests.llm.made_up import create_corpus_df, document

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = (
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apiKey",
        "ſecret",
        "toKen",
        "token: ",
        "token=",
    ),
    *(" ", "  ", "\n", ":", "=", '"', "'", "😀", "é", "﻿", "-", "hunter", "abc"),
    *(
        "AKIA",
        "AKIAMADEUP0123",
        "MADEUP01",
        "0123456789ab",
        "deadbeefcafe",
        "0123456789a",
    ),
)
NON_SECRET_STRINGS = (
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "usr/share/applications/defaults",
    "how-to-bake-bread-in-30-minutes",
    "MAXIMUM_NUMBER_OF_RETRIES_2024",
    "123456789012345678901",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
    "aB3aB3aB3aB3aB3aB3aB3aB3",
)


def reference_spans(text, values_only=False):
    spans = [
        (match.start(group if values_only else 0), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans)


def reference_redact(text, spans):
    parts, max_end = [], 0
    for start, _, _, end in sorted(
        reference_spans(text, True) + [span for span in spans if span.kind == "random"]
    ):
        parts += [text[max_end:start], "[SECRET]"] if start >= max_end else []
        max_end = max(max_end, end)
    return text and "".join(parts) + text[max_end:]


def random_keys(encoding, length, count):
    rng = random.Random(f"{encoding} {length}")
    return ["".join(rng.choices(ALPHABETS[encoding], k=length)) for _ in range(count)]


def scan_strings(spark, strings, **options):
    documents_df = create_corpus_df(
        spark,
        [
            document(doc_id, f"é😀 see {string}, twice")
            for doc_id, string in enumerate(strings)
        ],
    )
    scanner = fit_secret_scanner(documents_df, **options)
    rows = documents_df.select("text", scanner.spans()).collect()
    return scanner, [
        text[span.start : span.end] for text, spans in rows for span in spans
    ]


def test_pattern_spans_and_redaction_match_python_reference(spark, odd_rows):
    rng = random.Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in [12] * 300 + [60_000]]
    texts += [
        "token:token: abcdefgh",
        "secret=abcde secret=abcdef",
        "f" * 23 + " " + "f" * 24,
        "aZ9" * 40_000,
    ]
    documents_df = create_corpus_df(
        spark, odd_rows + [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    scanner = fit_secret_scanner(documents_df)
    rows = documents_df.select(
        "text", scanner.spans().alias("spans"), scanner.redacted().alias("redacted")
    ).collect()
    assert (
        len(rows) == len(odd_rows) + len(texts)
        and max(len(row.spans) for row in rows) > 1000
    )
    assert {span.kind for row in rows for span in row.spans} >= set(REFERENCE_PATTERNS)
    for text, spans, redacted in rows:
        assert [
            tuple(span) for span in spans if span.kind != "random"
        ] == reference_spans(text)
        assert spans == sorted(spans) and redacted == reference_redact(text, spans)


def test_detects_standalone_keys_in_every_encoding_without_duplicates_or_false_positives(
    spark,
):
    keys = [
        key
        for encoding in ALPHABETS
        for length in (22, 40, 86)
        for key in random_keys(encoding, length, 20)
    ]
    _, matches = scan_strings(spark, [*keys, *NON_SECRET_STRINGS])
    assert len(matches) == len(set(matches)) > 0.98 * len(keys) and set(matches) <= set(
        keys
    )


def test_length_bucket_dominated_by_identifiers_gets_stricter_cutoff(spark):
    rng = random.Random(5)
    words = (
        "Get Set User Id Name List Item Map To By Key Of Node Url Api V2 Db Row".split()
    )
    identifiers = {
        name[:22] for _ in range(1500) for name in ["".join(rng.choices(words, k=11))]
    }
    keys = {*random_keys("base62", 22, 300), *random_keys("base62", 64, 300)}
    scanner, strict_matches = scan_strings(spark, [*identifiers, *keys])
    _, lenient_matches = scan_strings(
        spark, [*identifiers, *keys], false_discovery_rate=1
    )
    assert scanner.cutoffs["base62:20"] > scanner.cutoffs["base62:64"] == 0.001
    assert (
        len(identifiers & set(strict_matches))
        < len(identifiers & set(lenient_matches)) / 2
    )
    assert len(keys & set(strict_matches)) > 0.85 * len(keys)


def find_borderline_key(spark, keys):
    keys_df = create_local_df(spark, zip(keys), "key string")
    scored_keys = keys_df.selectExpr(
        "key", combined_p_value("key", "'base62'")
    ).collect()
    return next(key for key, p_value in scored_keys if 0.1 < p_value < 0.2)


def test_heavily_duplicated_document_does_not_change_spans(spark):
    keys = random_keys("base62", 40, 1000)
    duplicates = [find_borderline_key(spark, keys)] * 500
    (scanner, matches), (scanner_with_duplicates, matches_with_duplicates) = (
        scan_strings(spark, keys),
        scan_strings(spark, keys + duplicates),
    )
    assert len(set(matches_with_duplicates)) == len(matches) > 990
    assert scanner_with_duplicates == scanner and sorted(
        matches_with_duplicates
    ) == sorted(matches + duplicates)


def test_sole_key_in_bucket_is_redacted_in_every_document(spark):
    key = find_borderline_key(spark, random_keys("base62", 40, 100))
    templates = ("log in with {}", "{} opens it")
    documents_df = create_corpus_df(
        spark,
        [
            document(doc_id, template.format(key))
            for doc_id, template in enumerate(templates)
        ],
    )
    redacted = redact_secrets(spark, documents_df, "").select("text").collect()
    assert {row.text for row in redacted} == {
        template.format("[SECRET]") for template in templates
    }


@pytest.mark.parametrize(
    ("encoding", "length"),
    [("hex", 32), ("base32", 26), ("base64", 24), ("base64", 200)],
)
def test_p_values_of_random_strings_are_approximately_uniform(spark, encoding, length):
    keys_df = create_local_df(
        spark, zip(random_keys(encoding, length, 2000)), "key string"
    )
    p_values = np.array(
        keys_df.selectExpr(combined_p_value("key", f"'{encoding}'")).collect()
    )
    assert [(p_values < alpha).mean() for alpha in (0.01, 0.05, 0.2)] == pytest.approx(
        [0.01, 0.05, 0.2], abs=0.04
    )


def test_each_randomness_test_detects_its_target_pattern(spark):
    keys_by_test = {
        "symbols": "0a00a0aa000a0a00a00aa0a0",
        "classes": "fabcedacfbdebadcfe1cafbe",
        "runs": "0819a2b3c4d5e6f708192a3b",
        "serial": "081a2b3c4d5e6f7f6d4b2908",
    }
    keys_df = create_local_df(spark, keys_by_test.items(), "name string, key string")
    rows = keys_df.selectExpr(
        "name", "key", infer_encoding("key"), randomness_p_values("key", "'hex'")
    ).collect()
    for name, key, encoding, p_values in rows:
        is_high = np.array([symbol >= "8" for symbol in key])
        expected_transitions = 2 * is_high.sum() * (~is_high).sum() / len(key)
        runs_z_score = (
            (is_high[1:] != is_high[:-1]).sum() - expected_transitions
        ) / math.sqrt(
            expected_transitions * (expected_transitions - 1) / (len(key) - 1)
        )
        assert encoding == "hex" and p_values[name] < 0.001
        low_bits = np.array([int(symbol, 16) % 8 for symbol in key])
        serial_z_score = (
            np.corrcoef(low_bits, np.roll(low_bits, 1))[0, 1] * 23 + 1
        ) / math.sqrt(24 * 21 / 25)
        assert p_values.serial == pytest.approx(
            math.erfc(abs(serial_z_score) / math.sqrt(2)), abs=1e-4
        )
        assert p_values.runs == pytest.approx(
            math.erfc(abs(runs_z_score) / math.sqrt(2)), abs=1e-4
        )


def test_scanner_handles_empty_input_and_avoids_python_udfs_and_shuffles(
    no_documents, odd_documents
):
    scanner = fit_secret_scanner(no_documents)
    assert (
        scanner == SecretScanner({})
        and no_documents.select(scanner.spans()).collect() == []
    )
    plan = (
        odd_documents.select(scanner.spans(), scanner.redacted())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
