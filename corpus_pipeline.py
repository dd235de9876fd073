"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages except the last
preserve the input columns. Every stage returns an empty DataFrame for empty input.

Usage: ``spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, struct, when

from haulcast.llm.corpus import held_out, read_documents, read_quality_labels
from haulcast.llm.language_id import fit_language_model, has_letter
from haulcast.llm.packing import pack_documents
from haulcast.llm.quality_classifier import fit_quality_classifier
from haulcast.llm.queries import CLASSIFIER_FOLDS, MIN_QUALITY_SCORE, SEQUENCE_END_ID
from haulcast.llm.secret_scan import fit_secret_scanner
from haulcast.llm.simhash import drop_near_duplicates
from haulcast.llm.tokenizing import library_encoder
from haulcast.runtime import start_session
from haulcast.sources.releases import publishing

# Midpoint between the scores for random letters (about 0.2) and an even mix of two known languages (about 0.5).
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match no known language, including null texts and texts with no letters.

    Documents in a known language are kept regardless of length, even if they quote other languages. If there are no
    language labels to train on, only documents with no letters are dropped.
    """
    model = fit_language_model(docs.filter(~held_out(CLASSIFIER_FOLDS)))
    return docs.filter(
        model.familiarity() >= MIN_LANGUAGE_SCORE if model.languages else has_letter()
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop low-scoring rows. No-op if there are no labels."""
    classifier = fit_quality_classifier(
        docs, read_quality_labels(spark, sf_dir).filter(~held_out(CLASSIFIER_FOLDS))
    )
    return (
        docs.filter(classifier.score() >= MIN_QUALITY_SCORE)
        if classifier.examples
        else docs
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` where the text changed. No rows are dropped."""
    redacted_df = docs.select(
        struct("*").alias("given"),
        fit_secret_scanner(docs).redacted().alias("redacted"),
    )
    columns = {name: redacted_df["given"][name] for name in docs.columns}
    if "n_chars" in columns:
        text_changed = redacted_df["redacted"] != columns["text"]
        columns["n_chars"] = when(text_changed, length("redacted")).otherwise(
            columns["n_chars"]
        )
    return redacted_df.select(
        *(
            col.alias(name)
            for name, col in (columns | {"text": redacted_df["redacted"]}).items()
        )
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each segment with its ``ids`` and their checksum."""
    return pack_documents(docs, library_encoder(spark), SEQUENCE_END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_copy),
    ("secret_scan", redact_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus, publish each stage's output as Parquet, and return the final DataFrame."""
    df = read_documents(spark, sf_dir)
    with publishing(spark, output_dir) as release:
        for name, stage in STAGES:
            df = release.write_table(name, stage(spark, df, sf_dir))
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="where to publish the result of each stage")
    given = parser.parse_args()
    run(start_session(), given.corpus_dir, given.output_dir)
