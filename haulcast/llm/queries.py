"""Jobs that run corpus operators on full tables with production settings, given a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32

from haulcast.functions.expressions import alias_exprs
from haulcast.llm.bpe import PrefixBpe
from haulcast.llm.corpus import (
    held_out,
    read_documents,
    read_embeddings,
    read_quality_labels,
)
from haulcast.llm.count_models import score_documents
from haulcast.llm.language_id import fit_language_model
from haulcast.llm.neighbours import build_index
from haulcast.llm.packing import pack_documents
from haulcast.llm.ppm import fit_ppm
from haulcast.llm.quality_classifier import fit_quality_classifier
from haulcast.llm.quality_rules import (
    fit_quality_limits,
    compute_document_stats,
    build_metric_sketches,
)
from haulcast.llm.records import write_records
from haulcast.llm.secret_scan import PATTERNS, RANDOM_KIND, fit_secret_scanner
from haulcast.llm.simhash import find_near_duplicate_groups
from haulcast.llm.tokenizing import library_encoder
from haulcast.llm.unigrams import fit_unigrams
from haulcast.runtime import materialize

CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
MIN_QUALITY_SCORE = 0.7
RECORD_END_ID = 2
SEQUENCE_END_ID = 1


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the regex-matched spans."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    documents = read_documents(spark, data_dir)
    pattern_spans = f"filter(found, span -> span.kind != '{RANDOM_KIND}')"
    return documents.select(
        "doc_id", fit_secret_scanner(documents).spans().alias("found")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('found')} AS spans",
    )


def export_token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token records, read them back, and return their token offsets, lengths and checksums."""
    encoder = library_encoder(spark, tokenizer_path)
    records = write_records(
        read_documents(spark, data_dir), encoder, RECORD_END_ID, output_dir
    )
    return records.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they meet the quality thresholds for their language and source.

    A document with fewer than 10 words, or with over 20% of its words in repeated n-grams, always fails.
    """
    stats_df = materialize(compute_document_stats(read_documents(spark, data_dir)))
    evaluated_df = fit_quality_limits(build_metric_sketches(stats_df)).judge(stats_df)
    base_failed = "(n_words < 10 OR 100 * n_repeat_words > 20 * n_words)"
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    flag_columns = alias_exprs(
        base_failed=base_failed, kept=f"NOT {base_failed} AND size(broken_rules) = 0"
    )
    return evaluated_df.select(
        "doc_id",
        *count_columns,
        *flag_columns,
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on the labels outside the test fold."""
    documents = read_documents(spark, data_dir)
    is_held_out = held_out(CLASSIFIER_FOLDS)
    classifier = fit_quality_classifier(
        documents, read_quality_labels(spark, data_dir).filter(~is_held_out)
    )
    scored_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    round_trip_column = (
        PrefixBpe.load(spark, tokenizer_path).round_trip().alias("coded")
    )
    summary_columns = alias_exprs(
        n_tokens="length(coded.ids) div 4",
        ids_sha256="sha2(coded.ids, 256)",
        decoded_sha256="sha2(coded.decoded, 256)",
    )
    return (
        read_documents(spark, data_dir)
        .select("doc_id", round_trip_column)
        .select("doc_id", *summary_columns)
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each segment's source, position and checksum."""
    packed_df = pack_documents(
        read_documents(spark, data_dir),
        library_encoder(spark, tokenizer_path),
        SEQUENCE_END_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its group of exact and near duplicates."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word- and byte-level models trained without the test fold."""
    documents = read_documents(spark, data_dir)
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    train_df = documents.filter(~is_held_out)
    scored_df = score_documents(documents, fit_unigrams(train_df), fit_ppm(train_df))
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the documents outside the test fold."""
    documents = read_documents(spark, data_dir)
    is_held_out = held_out(CLASSIFIER_FOLDS)
    prediction = (
        fit_language_model(documents.filter(~is_held_out)).identify().alias("guess")
    )
    predictions_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def find_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = 20, top_k: int = 20
) -> DataFrame:
    """Find the ``top_k`` neighbours by inner product for each vector whose id is a multiple of ``query_stride``."""
    embeddings = read_embeddings(spark, data_dir)
    return build_index(embeddings).search(
        embeddings.filter(f"vec_id % {query_stride} = 0"), top_k
    )
