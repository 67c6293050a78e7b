"""Strict JSON Lines parsing with Spark's built-in JSON functions.

This module works around three limitations of ``from_json``:

* it ignores content after the first value, so each line is wrapped in an envelope that must parse intact;
* it rewrites ``199.00`` as ``199.0``, so such numbers are quoted first;
* a type mismatch in one field can corrupt sibling fields, so those lines are reparsed as a variant.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, reduce
from operator import or_
from secrets import token_hex
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    replace,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

DecimalMode = Literal["rare", "common", "irrelevant", "marked"]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}

# Sentinels are random so that input cannot spoof the envelope or the escape marker. They never appear in output.
_OPENING, _CLOSING, _MARK = (f"~{token_hex(8)}" for _ in range(3))

_LOSSY_NUMBER_PATTERN = r"""(?x) \G
    ( (?: " [^"\\]* (?: \\. [^"\\]* )*+ "                       # whole tokens that stay as they are: strings,
        | [^"0-9-]+                                             # punctuation and literals,
        | (?: 0 | -?[1-9][0-9]{0,17}+ ) (?! [0-9.eE] )          # and integers that fit 64 bits
      )*+ )
    ( -? (?: 0 | [1-9][0-9]*+ ) (?: \.[0-9]++ )? (?: [eE][+-]?[0-9]++ )? ) (?= \s*+ [,}\]] )
"""
_OPENING_BRACE = r"(?:\{|\\u007[bB])"
_NEEDS_ESCAPING_PATTERN = (
    rf'[:,\[]\s*+(?:-?[0-9]++[.eE]|-0|-?[0-9]{{19}}|"{_OPENING_BRACE})'
)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but prevent downstream filters from inlining and re-evaluating an expensive expression."""
    return df.withColumn(name, explode(array(expr)))


def quote_numbers(text: Column, marker: str = "") -> Column:
    """Quote numbers that a parser could reformat, prefixing each with ``marker``."""
    return regexp_replace(text, _LOSSY_NUMBER_PATTERN, f'$1"{marker}$2"')


def escape_json(text: Column) -> Column:
    """Escape JSON so that fragments can be extracted as text without reformatting or ambiguity.

    Numbers that may not round-trip become marker-prefixed strings. Strings that start with ``{`` also get the marker.
    """
    escaped = quote_numbers(
        regexp_replace(text, f'"(?={_OPENING_BRACE})', f'"{_MARK}'), _MARK
    )
    return when(text.rlike(_NEEDS_ESCAPING_PATTERN), escaped).otherwise(text)


def unescape_json(text: Column) -> Column:
    """Reverse :func:`escape_json` on JSON text."""
    unescaped = regexp_replace(text, f'"{_MARK}([-+.eE0-9]+)"|{_MARK}', "$1")
    return when(text.contains(_MARK), unescaped).otherwise(text)


def unescape_scalar(value: Column) -> Column:
    """Strip the marker from a scalar parsed from escaped JSON. Numbers keep their original formatting."""
    return replace(value, lit(_MARK))


def with_object(
    lines: DataFrame, schema: str, decimals: DecimalMode = "rare", text: str = "payload"
) -> DataFrame:
    """Parse ``text`` with ``schema`` into ``line``, which is null unless the input is exactly one strict JSON object.

    String fields accept any scalar, and numbers keep their original formatting. Fields that do not match the schema
    are null. Set ``decimals`` to "rare" or "common" based on how often the selected fields contain decimals or other
    dots; this only affects performance. "irrelevant" is fastest but may reformat numbers. Use "marked" when the parsed
    fragments will be serialized back to JSON.
    """
    fast_parse, checked_parse, unwrapped = _build_parse_steps(schema, decimals, text)
    return with_column_evaluated_once(
        with_column_evaluated_once(lines, "line", fast_parse), "line", checked_parse
    ).withColumn("line", unwrapped)


@cache
def _build_parse_steps(
    schema: str, decimals: DecimalMode, text: str
) -> tuple[Column, Column, Column]:
    """Build the three successive expressions for ``line``. Cached because a job reuses them for every batch."""
    envelope_schema = f"frame map<string, array<{schema}>>"
    raw, line = col(text), col("line")
    records = line.frame[_OPENING]

    def wrap_payload(payload: Column) -> Column:
        return concat(
            lit(f'{{"frame":{{"{_OPENING}":['), payload, lit(f'],"{_CLOSING}":[]}}}}')
        )

    needs_reparse = line.trouble.isNotNull()
    if decimals == "rare":
        has_negative_zero = raw.contains("-0") & raw.rlike(r"-0[,}\s]")
        needs_reparse |= (
            records.cast("string").rlike(r"\.|Infinity") | has_negative_zero
        )
    lossless_json = wrap_payload(
        escape_json(raw) if decimals == "marked" else quote_numbers(raw)
    )
    fast_parse = from_json(
        lossless_json if decimals in ("common", "marked") else wrap_payload(raw),
        f"{envelope_schema}, trouble string",
        _STRICT_JSON_OPTIONS,
    )
    fallback_parse = try_variant_get(
        try_parse_json(lossless_json), "$", f"struct<{envelope_schema}>"
    )
    is_intact = (
        (size(line.frame) == 2)
        & line.frame[_CLOSING].isNotNull()
        & (size(records) == 1)
    )
    return (
        fast_parse,
        when(needs_reparse, fallback_parse).otherwise(line.dropFields("trouble")),
        when(is_intact, get(records, 0)),
    )


def wanted_or_malformed(lines: DataFrame, wanted: Column) -> DataFrame:
    """Keep ``wanted`` lines, unparsed, plus any that are not a single strict JSON object. No fields are extracted."""
    to_validate_df = with_column_evaluated_once(
        lines, "_other", when(~wanted, col("payload"))
    )
    return (
        with_object(to_validate_df, "struct<>", "irrelevant", "_other")
        .where(isnull("line"))
        .drop("line", "_other")
    )


def may_contain_string(text: Column, values: Iterable[str]) -> Column:
    """Build a cheap pre-parse filter that is false only if no JSON string in ``text`` can equal one of ``values``."""
    values = list(values)
    escape_prefix = (
        "\\u"
        if all(value.replace("-", "_").isidentifier() for value in values)
        else "\\"
    )
    return reduce(
        or_,
        [
            *(text.contains(f'"{value}"') for value in values),
            text.contains(escape_prefix),
        ],
    )
