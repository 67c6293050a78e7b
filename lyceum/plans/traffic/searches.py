"""Search keyword analysis.

Chinese is written without spaces, so it needs dictionary-based word segmentation. The dictionary is a table that is
joined to the search texts, so it may contain any number of words, of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    struct,
    trim,
    unhex,
    when,
)

from lyceum.functions.text import distinct_words
from lyceum.functions.times import MILLIS, epoch_to_utc_date
from lyceum.operators.lookup import lookup
from lyceum.operators.rows import complete, all_not_null
from lyceum.session import materialize
from lyceum.sources.behaviour_log import parse_log_events, prefilter_lines
from lyceum.sources.inputs import read_table

KEYWORD_ITEM_TYPE = "keyword"

HAN_PATTERN = r"\p{IsHan}"

# A token is a whole non-Han word or any other single character. Dictionary matches never split a token.
TOKEN_PATTERN = rf"(?s)[\p{{L}}\p{{Nd}}&&[^{HAN_PATTERN}]]+|."


def extract_keyword_searches(lines: DataFrame) -> DataFrame:
    """Return the date, device ID and ``text`` of every search in the behaviour log."""
    events = parse_log_events(
        prefilter_lines(lines, KEYWORD_ITEM_TYPE), "page.item_type", "page.item"
    )
    searches = events.where(col("page.item_type") == KEYWORD_ITEM_TYPE)
    return searches.select("event_date", "mid", col("page.item").alias("text")).where(
        all_not_null("text")
    )


def count_words(searches: DataFrame) -> DataFrame:
    """Count searches and distinct devices per day and word; a word counts once per search."""
    return (
        searches.withColumn("word", explode(distinct_words("text")))
        .groupBy("event_date", "word")
        .agg(count("*").alias("searches"), count_distinct("mid").alias("devices"))
    )


def segment(searches: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Lower-case each ``text`` and put spaces around its dictionary words, using forward maximum matching.

    Each dictionary ``word`` is lower-cased and trimmed, and may mix scripts. Runs of unmatched Han characters stay
    together and are separated from other scripts. Each distinct text is segmented once.
    """
    words = dictionary.select(trim(lower("word")).alias("word")).where(
        col("word").rlike(HAN_PATTERN)
    )
    # Safe to collect: a dictionary needs about n * n / 2 characters to have n distinct word lengths.
    word_lengths = [
        row[0] for row in words.select(F.size(_tokenize("word"))).distinct().collect()
    ]

    searches = searches.withColumn("text", lower("text"))
    texts = searches.select("text").where(col("text").rlike(HAN_PATTERN)).distinct()
    texts = materialize(
        texts.withColumns(
            {"text_id": unhex(sha2("text", 256)), "units": _tokenize("text")}
        )
    )
    start = col("start")
    size = col("size")
    tokens = col("units")
    candidates = (
        texts.withColumn("size", explode(lit(word_lengths).cast("array<int>")))
        .where(size <= F.size(tokens))
        .withColumn("start", explode(sequence(lit(0), F.size(tokens) - size)))
        .select(
            "text_id",
            "start",
            (start + size).alias("end"),
            _span_text(start, start + size).alias("word"),
        )
    )
    match = struct("start", (-col("end")).alias("longest_first"), "end")
    matches = candidates.join(words, "word", "left_semi").groupBy("text_id")
    matches = matches.agg(sort_array(collect_list(match)).alias("matches"))
    segmented = texts.join(matches, "text_id").select(
        "text", _segmented_text().alias("spaced")
    )
    return (
        lookup(searches, segmented, "text")
        .withColumn("text", coalesce("spaced", _pad_han_runs("text")))
        .drop("spaced")
    )


def search_keywords_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and devices per day and word, splitting only on spaces and punctuation."""
    return count_words(extract_keyword_searches(read_table(spark, data_dir, "ods_log")))


def search_keywords_segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and devices per day and word in the behaviour log, with Chinese word segmentation."""
    searches = materialize(
        extract_keyword_searches(read_table(spark, data_dir, "ods_log"))
    )
    return count_words(
        segment(searches, read_table(spark, data_dir, "search_dictionary"))
    )


def search_feed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and devices per day and word in the search feed, with Chinese word segmentation."""
    feed = read_table(spark, data_dir, "search_feed")
    searches = feed.select(
        epoch_to_utc_date("ts", MILLIS).alias("event_date"),
        "mid",
        col("search_text").alias("text"),
    )
    return count_words(
        segment(complete(searches), read_table(spark, data_dir, "search_dictionary"))
    )


def _tokenize(text: str) -> Column:
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def _span_text(start: Column, end: Column) -> Column:
    return array_join(F.slice("units", start + 1, end - start), "")


def _pad_han_runs(text: Column | str) -> Column:
    return regexp_replace(text, f"{HAN_PATTERN}+", " $0 ")


def _segmented_text() -> Column:
    """Concatenate ``units``, padding each of the sorted ``matches`` with spaces unless it overlaps an accepted match."""

    def append_match(acc: Column, match: Column) -> Column:
        unmatched = _pad_han_runs(_span_text(acc.end, match.start))
        word = _span_text(match.start, match.end)
        updated = struct(
            match.end.alias("end"),
            concat_ws(" ", acc.output, unmatched, word).alias("output"),
        )
        return when(match.start >= acc.end, updated).otherwise(acc)

    def append_remainder(acc: Column) -> Column:
        return concat_ws(
            " ", acc.output, _pad_han_runs(_span_text(acc.end, F.size("units")))
        )

    initial = struct(lit(0).alias("end"), lit("").alias("output"))
    return aggregate("matches", initial, append_match, append_remainder)
