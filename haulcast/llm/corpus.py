"""Corpus readers and train/test split helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels: ``doc_id`` and ``label`` (1 for high quality, 0 for low quality)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", "quality AS label"
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def to_valid_utf8(text_col: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing null with '' and invalid byte sequences with U+FFFD."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def select_id_and_text(
    documents: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``doc_id``, ``text`` sanitized with ``to_valid_utf8``, and any ``extra_cols`` cast to string."""
    extra_exprs = (expr(f"string({column}) AS {column}") for column in extra_cols)
    return documents.select(
        expr("bigint(doc_id) AS doc_id"), to_valid_utf8().alias("text"), *extra_exprs
    )


def held_out(num_folds: int, test_fold: int = 2) -> Column:
    """Check whether a row is in the test fold, based only on a hash of ``doc_id``. False for null IDs."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> {test_fold}")
