"""Turns raw documents into token ids: filter by quality, drop near duplicates, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. Every stage
except the last preserves the ``documents`` schema.
"""

from __future__ import annotations

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from lyceum.llm import bpe, presets
from lyceum.llm.corpus import read_corpus, clean_text
from lyceum.llm.mixing import mix_sources, word_count
from lyceum.llm.pii import fit_pii_tagger, redact_pii
from lyceum.llm.simhash import drop_near_duplicates
from lyceum.session import build_session, materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier. If there are no labels, all documents are kept."""
    scored_df = presets.with_quality_score(docs.select(COLUMNS), sf_dir)
    return scored_df.where(col("score") >= presets.MIN_QUALITY_SCORE).select(COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Null and blank texts form a single group."""
    return drop_near_duplicates(
        docs.select(COLUMNS), presets.SHINGLE_WORDS, presets.MAX_BIT_DISTANCE
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped, and rows without PII are unchanged."""
    redacted_df = redact_pii(docs.select(COLUMNS), fit_pii_tagger(docs))
    n_chars = when(col("n_redacted") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the production mixture, capped at one epoch to avoid reintroducing duplicates."""
    mixture_config = replace(presets.MIXTURE, max_epochs=1)
    return mix_sources(
        docs.select(COLUMNS), presets.mixture_levels(), word_count(), mixture_config
    ).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids`` (empty for null text) and flag whether the round trip is ``lossless``."""
    return bpe.encode_and_decode(
        docs.select(COLUMNS), presets.load_byte_ranks()
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == clean_text()).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared directory for the next."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
