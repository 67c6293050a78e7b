"""Queries that run each operator with production settings on a full table in ``data_dir``. Large outputs are hashed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    sha2,
    size,
    transform,
)

from lyceum.llm import bpe, presets
from lyceum.llm.corpus import held_out, read_corpus
from lyceum.llm.mixing import mix_sources, word_count
from lyceum.llm.pii import find_pii, fit_pii_tagger
from lyceum.llm.pii_patterns import KINDS
from lyceum.llm.quality_rules import apply_quality_rules, learn_quality_rules
from lyceum.llm.search import build_index, quantize, top_k
from lyceum.llm.simhash import near_duplicate_groups
from lyceum.llm.substring_dedup import remove_duplicate_substrings
from lyceum.llm.token_counts import count_tokens

QUERY_EVERY, NEIGHBOURS = 50, 5


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pre-tokens and unigram tokens in each document."""
    token_counts = count_tokens(
        read_corpus(spark, data_dir, "documents"), presets.load_unigram_model()
    )
    return token_counts.select("doc_id", "n_pre_tokens", "n_tokens")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_corpus(spark, data_dir, "documents"), presets.load_byte_ranks()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of the regex-matched spans."""
    documents = read_corpus(spark, data_dir, "documents")
    regex_spans = F.filter("pii_spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(regex_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(documents, fit_pii_tagger(documents)).select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector whose id is a multiple of 50."""
    vectors = quantize(read_corpus(spark, data_dir, "embeddings"))
    return top_k(
        build_index(vectors),
        vectors.where(col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings across the corpus; return each document's removed word count and remaining text hash."""
    deduplicated = remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents"), presets.MIN_REPEAT_WORDS
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    documents = read_corpus(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        documents, presets.SHINGLE_WORDS, presets.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the fixed and learned rules, and the matching rule."""
    documents = read_corpus(spark, data_dir, "documents")
    results = apply_quality_rules(
        documents,
        learn_quality_rules(documents, presets.training_labels(spark, data_dir)),
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *stat_columns, "base_failed", "kept", "rule")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production mixture's sampling schedule: one row per document and epoch in which it is sampled."""
    levels = presets.mixture_levels()
    mixed = mix_sources(
        read_corpus(spark, data_dir, "documents"), levels, word_count(), presets.MIXTURE
    )
    return mixed.select(
        "doc_id", levels[0].alias("domain"), "lang", "source", "epoch", "place"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and prediction (compression classifier), and its held-out flag."""
    scored = presets.with_quality_score(
        read_corpus(spark, data_dir, "documents"), data_dir
    )
    predicted = (col("score") >= presets.MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
