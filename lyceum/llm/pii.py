"""Detects and redacts PII: email addresses, IP addresses, card numbers and phone numbers.

Validated regex matches provide high-confidence spans, and a character-level BiLSTM-CRF adds the ones they miss.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from lyceum.llm.corpus import clean_text
from lyceum.llm.pii_labels import generate_synthetic_examples, sample_prose
from lyceum.llm.pii_patterns import KINDS, pattern_spans
from lyceum.llm.ragged import to_python_strings
from lyceum.llm.tagger import LabelledText, Span, SpanTagger, TrainingConfig, fit_tagger
from lyceum.llm.tasks import share, with_arrow_columns

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

# Shorter spans cannot be a personally identifying address or number.
MIN_SPAN_LENGTH = 5


def fit_pii_tagger(
    documents: DataFrame,
    labelled: Sequence[LabelledText] = (),
    max_documents: int = 1000,
    invented: int = 12_000,
    training: TrainingConfig | None = None,
) -> SpanTagger:
    """Train on ``labelled`` texts plus ``invented`` synthetic examples built from up to ``max_documents`` excerpts."""
    return fit_tagger(
        [
            *labelled,
            *generate_synthetic_examples(
                sample_prose(documents, max_documents), invented
            ),
        ],
        KINDS,
        training,
    )


def find_pii(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add or replace ``pii_spans`` (``kind``, ``start``, ``end``, ``by_pattern``), scanning each ``text`` in full.

    Offsets are in code points, and spans are sorted by start, then kind. All regex spans are included; a tagger span
    is included unless regex spans cover more than half of it. Null and empty texts have no spans. Rows are processed
    independently without a shuffle, so duplicates are preserved and empty input produces empty output.
    """
    shared_tagger = share(documents.sparkSession, tagger)

    def detect_batch(texts: pa.Array) -> dict:
        return {"pii_spans": _find_spans(to_python_strings(texts), shared_tagger.value)}

    return with_arrow_columns(
        documents, detect_batch, f"pii_spans {SPANS_SCHEMA}", clean_text()
    )


def redact_pii(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each :func:`find_pii` span in ``text`` with a placeholder such as ``[EMAIL]``, and add ``n_redacted``.

    Overlapping spans share one placeholder. Texts without PII, including nulls, are unchanged.
    """
    shared_tagger = share(documents.sparkSession, tagger)

    def redact_batch(texts: pa.Array) -> dict:
        detected = _find_spans(
            to_python_strings(texts.fill_null("")), shared_tagger.value
        )
        redacted = [
            _redact_spans(text, spans) if spans else text
            for text, spans in zip(to_python_strings(texts), detected)
        ]
        return {"text": redacted, "n_redacted": [len(spans) for spans in detected]}

    return with_arrow_columns(
        documents, redact_batch, "text string, n_redacted long", make_valid_utf8("text")
    )


def _find_spans(
    texts: Sequence[str], tagger: SpanTagger
) -> list[list[tuple[str, int, int, bool]]]:
    kind_order = [*KINDS, *tagger.kinds]
    return [
        sorted(
            _merge_spans(text, tagger_spans),
            key=lambda span: (span[1], kind_order.index(span[0]), span[2]),
        )
        for text, tagger_spans in zip(texts, tagger.find(texts))
    ]


def _merge_spans(
    text: str, tagger_spans: Sequence[Span]
) -> list[tuple[str, int, int, bool]]:
    regex_spans = pattern_spans(text)
    covered = bytearray(len(text))
    for _, start, end in regex_spans:
        covered[start:end] = b"\1" * (end - start)
    candidates = (
        span for span in tagger_spans if span.end - span.start >= MIN_SPAN_LENGTH
    )
    extra_spans = [
        span
        for span in candidates
        if 2 * covered.count(1, span.start, span.end) <= span.end - span.start
    ]
    return [(*span, True) for span in regex_spans] + [
        (*span, False) for span in extra_spans
    ]


def _redact_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
