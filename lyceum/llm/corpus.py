"""Corpus table schemas, document join keys, and bounded sampling of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lyceum.llm.tasks import configure_session
from lyceum.session import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}

DOCUMENT_KEY = "struct<doc_id: long, text_hash: int>"
FOLDS = 5


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the ``<name>.parquet`` file or subdirectory in ``data_dir``."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def clean_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def document_key() -> Column:
    """Return a non-null key for joining results back to documents. It distinguishes texts that share an id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash")
    )


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are for evaluation only; false for null."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0, lit(False)
    )


def sample_by_hash(df: DataFrame, limit: int, *columns: str) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``columns``, independent of row order and partitioning.

    Pre-filters to about twice the limit; otherwise the final sort would receive ``limit`` rows from every task.
    """
    row_hash = shiftrightunsigned(xxhash64(*columns), 1)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.where(row_hash < fraction * 2.0**63).orderBy(row_hash).limit(limit)


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and boolean ``good`` for at most ``limit`` documents whose ``quality`` is 0 or 1.

    Null labels and ids with conflicting labels are excluded. Ids are deduplicated, keeping the text that sorts first.
    """
    label_means = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("mean"))
    )
    valid_df = label_means.where(col("mean").isin(0, 1)).select(
        "doc_id", (col("mean") == 1).alias("good")
    )
    sample = sample_by_hash(
        materialize(valid_df.join(documents.select("doc_id"), "doc_id", "left_semi")),
        limit,
        "doc_id",
    )
    texts = documents.select("doc_id", clean_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return texts.groupBy("doc_id", "good").agg(F.min("text").alias("text"))
