"""Tests for the compression classifier, evaluated against held-out labels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, when

from lyceum.llm.compression_classifier import fit_compression_classifier, score_quality
from lyceum.llm.corpus import SCHEMAS, held_out, read_corpus
from lyceum.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
)
from tests.support import frame, collect_rows


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    labels_df = read_corpus(spark, large_dir, "labels")
    scored_pdf = (
        quality_scores(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.3)).all()
    assert scored_pdf.predicted[scored_pdf.quality == 1].mean() >= 0.99
    assert scored_pdf.predicted[scored_pdf.quality == 0].mean() <= 0.1
    assert ((scored_pdf.score - scored_pdf.quality) ** 2).mean() <= 0.02
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.quality.mean(), abs=0.02)


def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    flipped_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_corpus(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus(spark, data_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_rows(quality_scores(spark, str(tmp_path))) == collect_rows(
        quality_scores(spark, data_dir)
    )


@pytest.mark.parametrize("marks", [[], [1, 1], [0], [1, 0, 1, 0]])
def test_scores_edge_case_documents_for_any_label_set(spark, marks):
    texts = [prose(random.Random(1), 60_000), "z" * 3_000_000, *EDGE_CASE_TEXTS]
    documents_df = make_documents(spark, texts).withColumnRenamed("lang", "score")
    classifier = fit_compression_classifier(
        documents_df, frame(spark, SCHEMAS["labels"], enumerate(marks))
    )
    scores = [
        score
        for _, score in collect_rows(
            score_quality(documents_df, classifier), "doc_id", "score"
        )
    ]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert (
        scores[texts.index(None)] == scores[texts.index("")]
        and scores[-1] == scores[-2]
    )
    if not marks:
        assert set(scores) == {0.5}
        assert score_quality(documents_df.limit(0), classifier).collect() == []
        assert_conflicting_columns_preserved(score_quality(documents_df, classifier))


def test_training_sample_drops_longest_texts_to_fit_max_bytes(spark):
    documents_df = make_documents(spark, ["short", "also short", "long " * 100])
    classifier = fit_compression_classifier(
        documents_df,
        frame(spark, SCHEMAS["labels"], enumerate([1, 1, 1])),
        max_bytes=100,
    )
    assert classifier.dictionaries.good == b"\nshort\nalso short"
