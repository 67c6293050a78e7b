"""Detect pairs of exams submitted minutes apart by different users with nearly identical wrong answers.

Comparing all answer sheets of a popular paper would be quadratic, so sheets are joined only on signatures, each a hash
of three actual mistakes. This is prefix filtering: with mistakes ordered from rare to common, similar sheets must share
some mistakes in their prefixes. There are no false negatives, and every candidate pair is verified against the actual
answers. No step collects an entire sheet into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from lyceum.functions.numbers import floor_div
from lyceum.operators.lookup import lookup
from lyceum.operators.rows import all_not_null
from lyceum.plans.exams.question_review import normalized_wrong_answer
from lyceum.session import materialize
from lyceum.sources.inputs import read_table

MAX_GAP_SEC = 180
MIN_SHARED = 3
MIN_JACCARD_SIMILARITY = 0.75

# Long sheets are split into one hash bucket per this many mistakes, so their signature count grows only linearly.
MISTAKES_PER_BUCKET = 8


def extract_sheet_mistakes(answers: DataFrame) -> DataFrame:
    """Return one row per ``sheet`` and ``mistake`` for sheets with at least ``MIN_SHARED`` mistakes.

    The ``sheet`` struct includes the earliest answer time (``time``) and the mistake count (``size``).
    """
    sheet_keys = ["paper_id", "user_id", "exam_id"]
    entries = (
        answers.where(all_not_null(*sheet_keys, "question_id", "ts"))
        .withColumn("answer", normalized_wrong_answer())
        .groupBy(
            *sheet_keys,
            when(isnotnull("answer"), struct("question_id", "answer")).alias("mistake"),
        )
        .agg(F.min("ts").alias("ts"))
    )
    entries = materialize(entries)
    sheets = entries.groupBy(*sheet_keys).agg(
        F.min("ts").alias("time"), count("mistake").alias("size")
    )
    eligible_sheets = sheets.where(col("size") >= MIN_SHARED)
    mistakes = lookup(
        entries.where(all_not_null("mistake")),
        eligible_sheets,
        sheet_keys,
        missing="drop",
    )
    return mistakes.select(
        struct(*sheet_keys, "time", "size").alias("sheet"), "mistake"
    )


def compute_signatures(mistakes: DataFrame) -> DataFrame:
    """Hash every triple of a sheet's rarest mistakes that fall into the same bucket.

    With ``parts`` buckets, any ``2 * parts + 1`` shared mistakes include three in one bucket, and the rarest shared
    mistakes are preceded only by mistakes that the other sheet lacks. Both sheets must use the same bucket count, which
    the larger one determines. Each sheet is therefore bucketed for its own size and for that of its largest possible
    match; the count doubles too rarely to take a third value in between.
    """
    size = col("sheet.size")
    hashed = mistakes.select(
        "sheet", xxhash64("sheet.paper_id", "mistake").alias("hash")
    )
    with_frequency = lookup(
        hashed, hashed.groupBy("hash").agg(count("*").alias("sheets")), "hash"
    )
    ranked = with_frequency.withColumn(
        "rank", row_number().over(Window.partitionBy("sheet").orderBy("sheets", "hash"))
    )

    bucket_counts = array_distinct(
        array(_bucket_count(size), _bucket_count(floor(size / MIN_JACCARD_SIMILARITY)))
    )
    max_unshared = size - greatest(ceil(MIN_JACCARD_SIMILARITY * size), lit(MIN_SHARED))
    prefixes = ranked.withColumn("parts", explode(bucket_counts)).where(
        col("rank") <= max_unshared + 2 * col("parts") + 1
    )
    triples = prefixes.groupBy("sheet", "parts", pmod("hash", "parts")).agg(
        collect_list("hash").alias("hashes")
    )
    for col_name in ("first", "second", "third"):
        triples = triples.withColumn(col_name, explode("hashes"))
    return triples.where(
        (col("first") < col("second")) & (col("second") < col("third"))
    ).select(
        "sheet",
        xxhash64("first", "second", "third").alias("signature"),
        floor_div("sheet.time", MAX_GAP_SEC).alias("slot"),
        col("sheet.user_id").alias("user"),
    )


def find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Find sheets ``a`` and ``b`` from different users that share a signature and are close in time and size.

    Users are paired before sheets are joined in, so one user's duplicate sheets are never paired with each other.
    """
    other_signatures = signatures.select(
        "signature",
        *(col(name).alias(f"other_{name}") for name in ("sheet", "slot", "user")),
    )
    user_pairs = (
        signatures.drop("sheet")
        .distinct()
        .withColumn("other_slot", explode(sequence(col("slot") - 1, col("slot") + 1)))
        .join(
            other_signatures.drop("other_sheet").distinct(), ["signature", "other_slot"]
        )
        .where(col("user") < col("other_user"))
    )
    sheet_pairs = user_pairs.join(signatures, ["signature", "slot", "user"]).join(
        other_signatures, ["signature", "other_slot", "other_user"]
    )
    time_cols = ("a.time", "b.time")
    size_cols = ("a.size", "b.size")
    return (
        sheet_pairs.select(col("sheet").alias("a"), col("other_sheet").alias("b"))
        .withColumn("gap_sec", greatest(*time_cols) - least(*time_cols))
        .where(
            (col("gap_sec") <= MAX_GAP_SEC)
            & (least(*size_cols) >= MIN_JACCARD_SIMILARITY * greatest(*size_cols))
        )
        .distinct()
    )


def find_copying_suspects(answers: DataFrame) -> DataFrame:
    """Return the sheet pairs that meet the thresholds for shared mistake count and Jaccard similarity."""
    mistakes = materialize(extract_sheet_mistakes(answers))
    shared_count = col("shared_mistakes")
    return (
        find_candidate_pairs(materialize(compute_signatures(mistakes)))
        .join(mistakes.withColumnRenamed("sheet", "a"), "a")
        .join(mistakes.withColumnRenamed("sheet", "b"), ["b", "mistake"])
        .groupBy("a", "b", "gap_sec")
        .agg(count("*").alias("shared_mistakes"))
        .withColumn(
            "similarity", shared_count / (col("a.size") + col("b.size") - shared_count)
        )
        .where(
            (shared_count >= MIN_SHARED) & (col("similarity") >= MIN_JACCARD_SIMILARITY)
        )
        .select(
            "a.paper_id",
            *(
                col(f"{side}.{name}_id").alias(f"{name}_{side}")
                for side in "ab"
                for name in ("user", "exam")
            ),
            "shared_mistakes",
            "similarity",
            "gap_sec",
        )
    )


def answer_copy_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of exams suspected of being copied from one another."""
    return find_copying_suspects(read_table(spark, data_dir, "exam_question_feed"))


def _bucket_count(larger_size: Column) -> Column:
    """Return the largest power of two that leaves at least ``MISTAKES_PER_BUCKET`` mistakes per bucket (minimum 1)."""
    return F.pow(2, length(F.bin(floor(larger_size / MISTAKES_PER_BUCKET))) - 1).cast(
        "bigint"
    )
