"""End-to-end tests for the corpus pipeline. The added documents and their PII are synthetic."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from lyceum.llm.corpus import SCHEMAS, read_corpus
from lyceum.llm.pii import fit_pii_tagger
from lyceum.llm.pii_patterns import pattern_spans
from lyceum.llm.presets import MIXTURE
from lyceum.llm.tagger import TrainingConfig
from lyceum.session import materialize
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, words_of
from tests.support import frame


@pytest.fixture(scope="module")
def outputs(spark, sample_dir) -> list:
    """Return the input (with edge-case and duplicate rows added) and the output of each stage, run with extra columns."""
    docs_df = read_corpus(spark, sample_dir, "documents")
    edge_case_df = frame(
        spark, SCHEMAS["documents"], [(None, text) for text in EDGE_CASE_TEXTS]
    )
    stage_dfs = [docs_df.union(edge_case_df).union(docs_df.where(col("doc_id") < 20))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(
                stage(spark, with_conflicting_columns(stage_dfs[-1]), sample_dir)
            )
        )
    return [df.toPandas() for df in stage_dfs]


def test_intermediate_stages_preserve_columns_and_add_no_doc_ids(outputs):
    assert all(list(df) == corpus_pipeline.COLUMNS for df in outputs[:-1])
    assert all(
        current.doc_id.isin(previous.doc_id).all()
        for previous, current in zip(outputs, outputs[1:])
    )


def test_quality_filter_drops_low_quality_and_keeps_high_quality_documents(
    spark, sample_dir, outputs
):
    labels = read_corpus(spark, sample_dir, "labels").toPandas()
    retention_rate = (
        labels.doc_id.isin(outputs[1].doc_id).groupby(labels.quality).mean()
    )
    assert retention_rate[1] >= 0.98 and retention_rate[0] <= 0.15


def test_removes_duplicate_texts(outputs):
    assert not outputs[1].text.is_unique and outputs[2].text.is_unique
    assert len(outputs[2]) >= 0.95 * outputs[1].text.nunique()


def test_redaction_changes_only_texts_with_pii(outputs):
    joined = outputs[2].dropna().merge(outputs[3], on="doc_id", suffixes=("", "_after"))
    changed = joined[joined.text != joined.text_after]
    assert len(outputs[3]) == len(outputs[2]) and len(changed) > 10
    assert changed.text.str.contains("[0-9]{2}|@").all()
    assert (changed.n_chars_after == changed.text_after.str.len()).all()
    assert not any(map(pattern_spans, joined.text_after))


def test_mixture_meets_budget_and_is_encoded_losslessly(outputs):
    words_before, words_after = (
        sum(len(words_of(text)) for text in df.text) for df in outputs[3:5]
    )
    assert MIXTURE.share <= words_after / words_before <= MIXTURE.share + 0.12
    assert len(outputs[5]) == len(outputs[4]) and outputs[5].lossless.all()


def test_empty_corpus_returns_no_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "fit_pii_tagger",
        partial(fit_pii_tagger, training=TrainingConfig(steps=2)),
    )
    for name in ("documents", "labels"):
        frame(spark, SCHEMAS[name], []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
