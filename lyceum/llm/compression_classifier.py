"""Scores text quality by comparing compressed sizes under dictionaries trained on good and on bad text.

Both are Zstandard dictionaries. The difference in compressed size, per byte of text, is calibrated into a probability
by logistic regression on labelled texts held out from dictionary training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from lyceum.llm.corpus import labelled_sample, clean_text
from lyceum.llm.ragged import to_python_strings
from lyceum.llm.tasks import share, with_arrow_columns
from lyceum.session import materialize

DICTIONARY_BYTES = 256 << 10
SAMPLE_BYTES = 1024
LEVEL = 3

# Shorter matches occur in any dictionary and only add noise to the size difference.
MIN_MATCH = 6

# Added to the text length so that a one-byte difference on a very short text does not produce an extreme score.
LENGTH_SMOOTHING = 16

CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class CompressionDictionaries:
    good: bytes
    bad: bytes

    @staticmethod
    def of(texts: np.ndarray, is_good: np.ndarray) -> CompressionDictionaries:
        return CompressionDictionaries(
            _build_dictionary(texts[is_good]), _build_dictionary(texts[~is_good])
        )

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return features per text: bytes saved by the good dictionary over the bad, size under the good, and a bias.

        Sizes are normalized by text length. The second feature lets the calibration weight the two sizes differently,
        which is necessary when one dictionary was trained on more text than the other.
        """
        good_sizes, bad_sizes = (
            np.array(_compressed_sizes(texts, dictionary))
            for dictionary in (self.good, self.bad)
        )
        lengths = np.array([len(text) + LENGTH_SMOOTHING for text in texts])
        return np.column_stack(
            [
                (bad_sizes - good_sizes) / lengths,
                good_sizes / lengths,
                np.ones(len(texts)),
            ]
        )


@dataclass(frozen=True)
class CompressionClassifier:
    dictionaries: CompressionDictionaries
    calibration: np.ndarray

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        return _logistic(
            (self.dictionaries.evidence(texts) * self.calibration).sum(axis=1)
        )


def fit_compression_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 4000,
    max_bytes: int = 24 << 20,
) -> CompressionClassifier:
    """Fit a ``quality`` classifier on at most ``max_labelled`` full texts, dropping the longest to fit ``max_bytes``.

    Without labels every score is 0.5. If only one class is present, scores are biased towards that class.
    """
    sample = materialize(
        labelled_sample(documents, labels, max_labelled).withColumn(
            "bytes", octet_length("text")
        )
    )
    sizes = np.sort(sample.select("bytes").toArrow()["bytes"].to_numpy())
    size_cutoff = int(sizes[np.cumsum(sizes) > max_bytes].min(initial=max_bytes + 1))
    examples = sample.where(col("bytes") < size_cutoff).select(
        "doc_id", "good", col("text").cast("binary")
    )
    # Keep duplicate texts in the same fold to prevent leakage between dictionary training and calibration.
    examples = (
        examples.withColumn("fold", pmod(F.hash("text"), lit(CALIBRATION_FOLDS)))
        .toArrow()
        .sort_by("doc_id")
    )
    texts, is_good, folds = (
        examples[name].to_numpy() for name in ("text", "good", "fold")
    )

    features = np.zeros((len(texts), 3))
    for fold in range(CALIBRATION_FOLDS):
        held_out = folds == fold
        features[held_out] = CompressionDictionaries.of(
            texts[~held_out], is_good[~held_out]
        ).evidence(texts[held_out])
    return CompressionClassifier(
        CompressionDictionaries.of(texts, is_good), _calibrate(features, is_good)
    )


def score_quality(documents: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add or replace a ``score`` column between 0 and 1, computed from the full ``text`` and no other column.

    Null text is scored as an empty string. Rows are scored independently, so duplicates are preserved and empty input
    produces empty output. Requires no shuffle.
    """
    shared_classifier = share(documents.sparkSession, classifier)

    def score_batch(texts: pa.Array) -> dict:
        return {"score": shared_classifier.value.scores(to_python_strings(texts))}

    return with_arrow_columns(
        documents, score_batch, "score double", clean_text().cast("binary")
    )


def _build_dictionary(texts: Sequence[bytes]) -> bytes:
    """Use the raw texts as the dictionary if they fit; otherwise train a Zstandard dictionary on them."""
    if sum(map(len, texts)) <= DICTIONARY_BYTES:
        return b"\n".join([b"", *texts])
    samples = [
        text[start : start + SAMPLE_BYTES]
        for text in texts
        for start in range(0, len(text), SAMPLE_BYTES)
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=8, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails when the samples are too uniform, so fall back to truncated raw text.
        return b"\n".join([b"", *texts])[:DICTIONARY_BYTES]


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> list[int]:
    params = zstandard.ZstdCompressionParameters.from_level(
        LEVEL,
        min_match=MIN_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0,
        write_dict_id=0,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    )
    return [len(compressor.compress(text)) for text in texts]


def _calibrate(
    features: np.ndarray,
    is_good: np.ndarray,
    ridge: float = 1e-4,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Fit Platt scaling with Newton's method. Targets are smoothed away from 0 and 1, more so for small samples."""
    targets = np.where(
        is_good,
        (is_good.sum() + 1) / (is_good.sum() + 2),
        1 / (len(is_good) - is_good.sum() + 2),
    )

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = _logistic(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + ridge * weights
        )
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(weights) - loss(next_weights) <= tolerance:
            return weights
        weights = next_weights


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
