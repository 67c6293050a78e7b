"""Production operator settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lyceum.llm.compression_classifier import fit_compression_classifier, score_quality
from lyceum.llm.corpus import held_out, read_corpus
from lyceum.llm.mixing import WILDCARD, MixtureConfig
from lyceum.llm.token_counts import UnigramModel
from lyceum.llm.vocabularies import read_piece_scores, read_ranks, tokenizer_file

MIN_QUALITY_SCORE = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_REPEAT_WORDS = 35

# Sources by domain. Unlisted sources default to the domain "other".
DOMAINS = {
    "web": [f"src{i}" for i in range(8)],
    "reference": [f"src{i}" for i in range(8, 14)],
    "forums": [f"src{i}" for i in range(14, 20)],
}

MIXTURE = MixtureConfig(
    weights={
        ("web",): 4,
        ("reference",): 4,
        ("forums",): 2,
        (WILDCARD, "en"): 5,
        (WILDCARD, "de"): 2,
        (WILDCARD, "es"): 2,
        (WILDCARD, "fr"): 2,
        ("web", WILDCARD, "src0"): 3,
    },
    share=0.75,
    max_epochs=2,
)


def mixture_levels() -> list[Column]:
    """Return the columns of the mixture hierarchy: domain, language and source."""
    domain = lit("other")
    for name, sources in DOMAINS.items():
        domain = when(col("source").isin(sources), name).otherwise(domain)
    return [domain, col("lang"), col("source")]


def load_byte_ranks(directory: str | None = None) -> dict[bytes, int]:
    return read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", directory))


def load_unigram_model(directory: str | None = None) -> UnigramModel:
    return UnigramModel(
        read_piece_scores(tokenizer_file("piece_bpe_32k.model", directory))
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_corpus(spark, data_dir, "labels").where(~held_out())


def with_quality_score(documents: DataFrame, data_dir: str) -> DataFrame:
    """Fit the compression classifier on the documents with training labels, then add ``score`` to every document."""
    labels = training_labels(documents.sparkSession, data_dir)
    return score_quality(documents, fit_compression_classifier(documents, labels))
