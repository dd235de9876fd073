import base64
import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import keep_known_languages
from haulcast.errors import DataQualityError
from haulcast.llm import language_id
from haulcast.llm.language_id import SpectrumFeaturizer, fit_language_model
from tests.llm.made_up import create_corpus_df, document, make_corpus, prose


def reference_ngram_kernel(left, right):
    def extract_ngrams(text):
        padded = f" {text} ".lower()
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        }

    return (
        len(extract_ngrams(left) & extract_ngrams(right))
        / (len(extract_ngrams(left)) * len(extract_ngrams(right))) ** 0.5
    )


def test_matches_exact_kernel_ridge_when_all_examples_are_landmarks(spark):
    rows = [row | {"text": row["text"][:25]} for row in make_corpus(40)]
    train_rows = rows[:30]
    languages = ["aa", "bb", "cc"]
    model = fit_language_model(
        create_corpus_df(spark, train_rows),
        penalty=0.3,
        spectrum=SpectrumFeaturizer(bits=20),
    )
    kernel_matrix = np.array(
        [
            [reference_ngram_kernel(row["text"], other["text"]) for other in train_rows]
            for row in rows
        ]
    )
    targets = np.array(
        [[int(row["lang"] == lang) for lang in languages] for row in train_rows]
    )
    expected_scores = kernel_matrix @ np.linalg.solve(
        kernel_matrix[:30] + 0.3 * np.eye(30), targets
    )
    predictions = [
        pred
        for _, pred in sorted(
            create_corpus_df(spark, rows).select("doc_id", model.identify()).collect()
        )
    ]
    assert [pred.lang for pred in predictions] == [
        languages[i] for i in expected_scores.argmax(axis=1)
    ]
    assert [pred.score for pred in predictions] == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=0.01
    )


def test_identifies_held_out_documents_with_few_landmarks_and_bounded_sample(spark):
    documents = create_corpus_df(spark, make_corpus(900))
    model = fit_language_model(
        documents.filter("doc_id < 600"), examples_per_language=50, landmarks=24
    )
    predictions = (
        documents.filter("doc_id >= 600").select("lang", model.identify()).collect()
    )
    assert np.mean([lang == pred.lang for lang, pred in predictions]) > 0.98


@pytest.mark.parametrize("learned", [("aa", "bb"), ("aa", "bb", "cc")])
def test_keeps_mixed_known_languages_and_drops_unknown_scripts_of_any_length(
    spark, learned
):
    rng = random.Random(3)

    def make_script_text(base_codepoint, num_words):
        return " ".join(
            "".join(chr(base_codepoint + rng.randrange(30)) for _ in range(5))
            for _ in range(num_words)
        )

    mixed_texts = [
        f"{prose(rng, 'aa', num_words)} {prose(rng, 'bb', 100 - num_words)}"
        for num_words in range(10, 100, 5)
    ]
    unknown_texts = [
        make_script_text(ord(letter), num_words)
        for letter in "ж漢"
        for num_words in (3, 300, 20_000)
    ]
    labelled_rows = [row for row in make_corpus(200) if row["lang"] in learned]
    rows = labelled_rows + [
        document(-1, text, None) for text in mixed_texts + unknown_texts
    ]
    filtered_df = keep_known_languages(spark, create_corpus_df(spark, rows), "")
    assert sorted(
        row.text for row in filtered_df.filter("doc_id = -1").collect()
    ) == sorted(mixed_texts)


def make_prose_with_rare_words(rng, lang, num_sentences):
    """Generate synthetic prose with rare words, so that the n-gram vocabulary grows with length as in real text."""
    return " ".join(
        f"{prose(rng, lang, 16)} {''.join(rng.choices(ascii_lowercase, k=8))}"
        for _ in range(num_sentences)
    )


def test_keeps_known_languages_of_any_length_and_drops_long_noise(spark):
    rng = random.Random(7)
    # The attachment and noise are synthetic test data generated from random bytes and letters.
    attachment = base64.b64encode(rng.randbytes(7500)).decode()
    known_texts = [
        make_prose_with_rare_words(rng, "bb", 30_000),
        f"{prose(rng, 'bb', 20_000)} {attachment}",
        " ".join(prose(rng, lang, 5000) for lang in ("aa", "bb", "cc")),
        prose(rng, "aa", 300) + "-" * 50_000,
    ]
    noise_texts = [
        attachment,
        "".join(rng.choices(ascii_lowercase + " " * 5, k=500_000)),
    ]
    rows = make_corpus(200) + [
        document(1000 + i, text, None)
        for i, text in enumerate(known_texts + noise_texts)
    ]
    filtered_df = (
        keep_known_languages(spark, create_corpus_df(spark, rows), "")
        .filter("doc_id >= 1000")
        .select("doc_id")
    )
    assert len(known_texts[0]) > 3_000_000
    assert sorted(row.doc_id - 1000 for row in filtered_df.collect()) == list(
        range(len(known_texts))
    )


def test_score_is_stable_across_text_lengths(spark):
    rng = random.Random(8)
    model = fit_language_model(create_corpus_df(spark, make_corpus(200)))
    documents = create_corpus_df(
        spark,
        [
            document(n, make_prose_with_rare_words(rng, "aa", n))
            for n in (20, 400, 8000)
        ],
    )
    scores = [pred.score for (pred,) in documents.select(model.identify()).collect()]
    assert max(scores) - min(scores) < 0.05


def test_splitting_into_passages_preserves_all_ngrams():
    text = pa.array([make_prose_with_rare_words(random.Random(9), "cc", 3000)])
    (_, chunked), (_, unchunked) = (
        next(SpectrumFeaturizer(passage_chars=size).features(text))
        for size in (500, 10**9)
    )
    np.testing.assert_array_equal(chunked.grams, unchunked.grams)


def test_landmark_and_ngram_weights_give_same_scores(odd_documents, monkeypatch):
    ngram_score = fit_language_model(odd_documents).identify()["score"]
    monkeypatch.setattr(language_id, "_MAX_GRAM_WEIGHTS", 0)
    scores = np.array(
        odd_documents.select(
            ngram_score, fit_language_model(odd_documents).identify()["score"]
        ).collect()
    )
    np.testing.assert_allclose(scores[:, 0], scores[:, 1], atol=1e-4)


def test_edge_case_rows_get_known_language_unless_text_has_no_letters(
    odd_documents, odd_rows, tight_limits
):
    predictions = odd_documents.select(
        "text", fit_language_model(odd_documents).identify()
    ).collect()
    assert len(predictions) == len(odd_rows)
    for text, (lang, score) in predictions:
        has_letters = any(map(str.isalpha, text or ""))
        assert (
            lang in ("aa", "bb", "cc") and 0 <= score <= 1
            if has_letters
            else (lang, score) == ("und", 0)
        )


def test_fit_with_zero_one_and_too_many_languages(
    spark, no_documents, odd_documents, monkeypatch
):
    untrained_prediction = fit_language_model(no_documents).identify()
    assert {
        tuple(pred) for (pred,) in odd_documents.select(untrained_prediction).collect()
    } == {("und", 0)}
    assert no_documents.select(untrained_prediction).collect() == []
    monolingual_df = create_corpus_df(
        spark,
        [document(1, "the same"), document(2, "the same"), document(3, "other", None)],
    )
    assert {
        pred.lang
        for (pred,) in monolingual_df.select(
            fit_language_model(monolingual_df).identify()
        ).collect()
    } == {"aa"}
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(DataQualityError, match="more than 2 values"):
        fit_language_model(odd_documents)
