"""The jobs over a whole folder of tables. The credentials in it are made up for the tests."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from haulcast.llm import queries
from haulcast.llm.corpus import read_documents
from haulcast.llm.tokenizing import ID_TYPE, load_tokenizer
from haulcast.runtime import create_local_df, run_concurrently
from tests.llm.made_up import create_corpus_df, document, is_junk, make_corpus
from tests.support import assert_same_rows, latest_release_dir

SECRET_SUFFIX = " token = 'made-up' then q7ZxK2mPv9LtB4nWc8RjY3hF"
SECRET_DOC_ID = 1001
SUFFIXES_BY_DOC_ID = {
    SECRET_DOC_ID: SECRET_SUFFIX,
    SECRET_DOC_ID + 1: f" {'a' * 30} {'ab' * 15} !",
}
TEXT_JOBS = (
    queries.scan_secrets,
    queries.export_token_records,
    queries.apply_quality_rules,
    queries.classify_quality,
    queries.encode_and_decode,
    queries.pack_sequences,
    queries.group_near_duplicates,
    queries.score_fluency,
    queries.identify_languages,
    corpus_pipeline.run,
)


def write_corpus(
    spark, data_dir, rows, label_fn=lambda doc_id: int(not is_junk(doc_id))
):
    labels = [
        (row["doc_id"], label_fn(row["doc_id"]))
        for row in rows
        if 1000 <= (row["doc_id"] or 0) < 2000
    ]
    create_corpus_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def in_test_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2


def as_bytes(ids):
    return np.array(ids, ID_TYPE).tobytes()


@pytest.fixture(scope="module")
def rated_rows():
    rows = [row | {"doc_id": 1000 + row["doc_id"]} for row in make_corpus(300, seed=8)]
    return [
        document(
            row["doc_id"],
            row["text"] + SUFFIXES_BY_DOC_ID.get(row["doc_id"], ""),
            row["lang"],
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, odd_rows, rated_rows, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), odd_rows + rated_rows)


def test_jobs_return_expected_digests_and_folds(
    spark, corpus_dir, odd_rows, rated_rows, ids_of
):
    def collect_by_doc_id(job):
        rows = job(spark, corpus_dir).collect()
        assert len(rows) == len(odd_rows + rated_rows)
        return {row.doc_id: row for row in rows if row.doc_id is not None}

    text = rated_rows[1]["text"]
    ids = ids_of(text)
    assign_span = f"assign:{text.index('token')}:{text.index('made-up') + 7}"
    spans = f"{assign_span},random:{len(text) - 24}:{len(text)}"
    assert collect_by_doc_id(queries.scan_secrets)[SECRET_DOC_ID][1:] == (
        1,
        0,
        0,
        hashlib.sha256(assign_span.encode()).hexdigest(),
        spans,
    )
    assert collect_by_doc_id(queries.export_token_records)[SECRET_DOC_ID][2:] == (
        len(ids) + 1,
        zlib.crc32(as_bytes([*ids, 2])),
    )
    digests = (
        hashlib.sha256(data).hexdigest()
        for data in (as_bytes(ids), load_tokenizer().decode(ids).encode())
    )
    assert collect_by_doc_id(queries.encode_and_decode)[SECRET_DOC_ID][1:] == (
        len(ids),
        *digests,
    )
    for segment in (
        queries.pack_sequences(spark, corpus_dir)
        .where(f"doc_id = {SECRET_DOC_ID}")
        .collect()
    ):
        assert segment.ids_crc32 == zlib.crc32(
            as_bytes([*ids, 1][segment.start : segment.start + segment.length])
        )
    assert collect_by_doc_id(queries.group_near_duplicates)[102][1:] == ("0" * 16, 100)
    assert all(
        row.held_out == in_test_fold(doc_id, 7)
        for doc_id, row in collect_by_doc_id(queries.score_fluency).items()
    )
    for row in collect_by_doc_id(queries.apply_quality_rules).values():
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and not row.broken_rules)


@pytest.mark.parametrize("job", [queries.classify_quality, queries.identify_languages])
def test_held_out_labels_do_not_affect_predictions(spark, rated_rows, tmp_path, job):
    mislabelled_rows = [
        row | {"lang": "zz"} if in_test_fold(row["doc_id"], 4) else row
        for row in rated_rows
    ]
    mislabelled_dir = write_corpus(
        spark,
        tmp_path / "spoiled",
        mislabelled_rows,
        lambda doc_id: int(is_junk(doc_id) == in_test_fold(doc_id, 4)),
    )
    rows = sorted(
        job(spark, write_corpus(spark, tmp_path / "true", rated_rows)).collect()
    )
    assert all(row.held_out == in_test_fold(row.doc_id, 4) for row in rows)
    for row, other in zip(
        rows, sorted(job(spark, mislabelled_dir).collect()), strict=True
    ):
        assert tuple(row) == pytest.approx(tuple(other), abs=1e-4)


@pytest.fixture(scope="module")
def broken_and_mended(spark, rated_rows, tmp_path_factory):
    """Return two corpus directories: one with deliberately invalid UTF-8, and one with U+FFFD in its place."""
    invalid_utf8 = (
        b" caf\xe9 \xff\xfe half\xe2\x82" + SECRET_SUFFIX.encode() + b" \xf0\x9f"
    )
    source_dir = write_corpus(spark, tmp_path_factory.mktemp("whole"), rated_rows)
    data_dirs = []
    for suffix in (invalid_utf8, invalid_utf8.decode(errors="replace").encode()):
        data_dirs.append(str(tmp_path_factory.mktemp("corpus")))
        text_with_suffix = expr(
            f"if(doc_id % 7 = 0, concat(text, string(X'{suffix.hex()}')), text)"
        )
        read_documents(spark, source_dir).withColumn(
            "text", text_with_suffix
        ).write.parquet(f"{data_dirs[-1]}/documents.parquet")
        spark.read.parquet(f"{source_dir}/labels.parquet").write.parquet(
            f"{data_dirs[-1]}/labels.parquet"
        )
    return data_dirs


@pytest.mark.parametrize("job", TEXT_JOBS)
def test_invalid_utf8_is_treated_as_replacement_characters(
    spark, broken_and_mended, job
):
    tasks = (
        lambda data_dir=data_dir: job(spark, data_dir).toArrow()
        for data_dir in broken_and_mended
    )
    assert_same_rows(*run_concurrently(spark, *tasks), tolerance=1e-4)


def test_nearest_neighbour_search_has_high_recall_on_sample(spark, sample_dir):
    embeddings_pdf = spark.read.parquet(f"{sample_dir}/embeddings.parquet").toPandas()
    ids = embeddings_pdf.vec_id.to_numpy()
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids, scores)
        if query_id % 20 == 0
        for vec_id in ids[np.lexsort((ids, -row))[:20]]
    }
    actual = (
        queries.find_neighbours(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) > 0.99 * len(
        expected
    )


def test_each_pipeline_stage_produces_expected_output(
    spark, corpus_dir, rated_rows, ids_of, tmp_path
):
    segments = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{latest_release_dir(tmp_path)}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == create_corpus_df(spark, []).dtypes for df in stage_dfs)
    with_letters, quality_filtered, deduplicated, redacted = (
        df.collect() for df in stage_dfs
    )

    def get_doc_ids(rows):
        return [row.doc_id for row in rows]

    labelled_ids = {row["doc_id"] for row in rated_rows}
    clean_ids = {doc_id for doc_id in labelled_ids if not is_junk(doc_id)}
    duplicate_ids = set(range(200, 240))
    assert not {100, 101, 102, 105, 114} & set(
        get_doc_ids(with_letters)
    ) and clean_ids < labelled_ids & set(get_doc_ids(with_letters))
    assert (
        labelled_ids & set(get_doc_ids(quality_filtered)) == clean_ids
        and duplicate_ids < set(get_doc_ids(quality_filtered))
        and get_doc_ids(quality_filtered).count(1) == 3
    )
    assert (
        clean_ids | {3} < set(get_doc_ids(deduplicated))
        and not duplicate_ids & set(get_doc_ids(deduplicated))
        and get_doc_ids(deduplicated).count(1) == 1
    )
    secret_row, hex_row = sorted(set(redacted) - set(deduplicated))
    assert hex_row.text == rated_rows[2]["text"].replace(
        SUFFIXES_BY_DOC_ID[SECRET_DOC_ID + 1], " [SECRET] [SECRET] !"
    )
    assert len(redacted) == len(deduplicated) and (
        secret_row.doc_id,
        secret_row.n_chars,
    ) == (SECRET_DOC_ID, len(secret_row.text))
    assert secret_row.text.endswith(" token = '[SECRET]' then [SECRET]")
    assert sum(segment.length for segment in segments) == sum(
        len(ids_of(row.text)) + 1 for row in redacted
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_pipeline_without_training_data_drops_only_texts_without_letters(
    spark, tmp_path
):
    rows = [
        document(doc_id, text, None, None)
        for doc_id, text in enumerate([None, "123", "some words", "more"])
    ]
    segments = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).collect()
    assert {segment.doc_id for segment in segments} == {2, 3}
