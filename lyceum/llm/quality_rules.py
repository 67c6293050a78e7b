"""Document quality filtering using two fixed rules and a decision list learned from text statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from lyceum.llm.corpus import labelled_sample
from lyceum.llm.decision_list import DecisionList, learn_decision_list
from lyceum.llm.text_statistics import with_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Feature name -> (numerator column, denominator column).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def features() -> dict[str, Column]:
    """Return the rule features as expressions over ``with_statistics`` columns. A zero denominator gives 0."""
    ratios = {
        name: col(numer) / greatest(denom, lit(1))
        for name, (numer, denom) in RATIOS.items()
    }
    return {**ratios, "n_words": col("n_words").cast("double")}


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> DecisionList:
    """Fit a ``quality`` decision list on up to ``max_labelled`` documents. With no labels, it accepts everything."""
    sample = with_statistics(labelled_sample(documents, labels, max_labelled))
    feature_columns = [column.alias(name) for name, column in features().items()]
    examples = (
        sample.select("doc_id", "good", *feature_columns)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    return learn_decision_list(
        examples[list(features())], examples["good"].to_numpy(bool)
    )


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add statistics and filter results for each full ``text``, replacing existing columns with the same names.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words (including null and empty texts) or with more than
    ``MAX_REPEAT_PERCENT`` of their words in repeated n-grams. ``kept`` is false for these rows and is otherwise decided
    by ``rules``; ``rule`` is the first matching learned rule. Rows are evaluated independently without a shuffle, so
    duplicates are preserved and empty input produces empty output.
    """
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    passes_rules = ~base_failed & rules.verdict(features())
    result_columns = {
        "base_failed": base_failed,
        "kept": passes_rules,
        "rule": rules.deciding_rule(features()),
    }
    return with_statistics(documents).withColumns(result_columns)
