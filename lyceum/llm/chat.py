"""Formats conversations of text, images, audio and documents as training sequences.

A visitor flattens each typed content part: text is escaped, and every other part becomes a numbered placeholder
recorded with its URI and the number of tokens it will expand to. Implemented entirely with Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    every,
    flatten,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

# Schema of a content part. Its ``type`` determines which of the other fields apply.
PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

# An escape sequence that decodes to an empty string. Inserted into a control string so that it parses as plain text.
BREAK = "\\&"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``role_end``, content, ``turn_end``.

    Escaped text never contains these three delimiters, ``placeholder_start`` or the ``reserved`` strings.
    """

    turn_start: str = "<s>[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    placeholder_start: str = "<|"
    placeholder_end: str = "|>"
    reserved: tuple[str, ...] = ("<s>", "[ROLE]", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or set(control) & set(BREAK) for control in self.controls
        ):
            raise ValueError(
                f"control strings need two or more characters, and none of {BREAK}"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            self.placeholder_start,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings, including a trailing prefix that the next part could complete."""
        patterns = []
        for control in self.controls:
            partial_patterns = [
                re.escape(control[1:end]) + r"\z" for end in range(1, len(control))
            ]
            patterns.append(
                f"{re.escape(control[0])}(?={'|'.join([re.escape(control[1:]), *partial_patterns])})"
            )
        escaped = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
        return regexp_replace(escaped, "|".join(patterns), "$0\\" + BREAK)

    def unescape(self, text: str) -> str:
        return "\\".join(piece.replace(BREAK, "") for piece in text.split("\\\\"))

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and content of each turn in a formatted sequence."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, _, content = turn.removeprefix(self.turn_start).partition(
                self.role_end
            )
            yield self.unescape(role), self.unescape(content)


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a part by dispatching to its ``visit_<type>`` method. Subclass to support other types or encoders.

    Text token counts are estimated from byte length. A null or non-positive size is treated as the minimum size.
    """

    template: ChatTemplate = field(default_factory=ChatTemplate)
    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 768

    def visit(self, part: Column) -> Column:
        """Return a struct of ``kind``, ``literal`` (null for an attachment), ``uri`` and ``tokens``.

        Null parts and parts with a null or unknown type are treated as text.
        """
        flattened = self.visit_text(part)
        for method in dir(self):
            if method.startswith("visit_") and method != "visit_text":
                matches_type = part["type"] == method.removeprefix("visit_")
                flattened = when(matches_type, getattr(self, method)(part)).otherwise(
                    flattened
                )
        return flattened

    def visit_text(self, part: Column) -> Column:
        tokens = ceil(
            coalesce(octet_length(part["text"]), lit(0)) / self.bytes_per_token
        )
        return _build_piece(
            lit("text"), self.template.escape(part["text"]), lit(None), tokens
        )

    def visit_image(self, part: Column) -> Column:
        n_cols, n_rows = (
            _ceil_at_least_one(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self.attachment(part, n_cols * n_rows)

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            part, _ceil_at_least_one(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            part, _ceil_at_least_one(part["pages"]) * self.tokens_per_page
        )

    def attachment(self, part: Column, tokens: Column) -> Column:
        return _build_piece(part["type"], lit(None), part["uri"], tokens)


def _ceil_at_least_one(value: Column) -> Column:
    return greatest(ceil(value).try_cast("int"), lit(1)).cast("long")


def _build_piece(kind: Column, literal: Column, uri: Column, tokens: Column) -> Column:
    return struct(kind, literal, uri, tokens).cast(
        "struct<kind: string, literal: string, uri: string, tokens: long>"
    )


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame, visitor: PartVisitor | None = None, segment_turns: int = 256
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_SCHEMA``) as training sequences.

    Other columns are ignored. Returns one row per ``conv_id`` and ``segment``. A segment covers ``segment_turns``
    consecutive turn numbers, so arbitrarily long conversations are distributed across tasks. Concatenating the
    segments in order gives the full conversation.

    * ``formatted`` is the segment's text, and ``n_turns`` its turn count.
    * ``is_whole`` is true if the entire conversation is in segment 0 and needs no reassembly.
    * ``loss_spans`` (``start``, ``end``) cover the text parts of trained roles, in code points of ``formatted``.
    * ``attachments`` lists ``placeholder``, ``kind``, ``uri``, ``tokens`` and ``start``, numbered from 1 in order.
    * ``expanded_tokens`` is the total token count of all parts.

    A null role, text or parts array is treated as empty. Null turns sort last, in the null segment, and null ids form
    one conversation. Rows with duplicate turn numbers are all kept, ordered by role and then content. Empty input
    produces empty output.
    """
    visitor = visitor or PartVisitor()
    template = visitor.template
    turn = col("turn").cast("long")
    flattened = struct(
        turn.isNull().alias("unnumbered"),
        turn.alias("turn"),
        coalesce("role", lit("")).alias("role"),
        transform(coalesce("parts", array()), lambda part: visitor.visit(part)).alias(
            "pieces"
        ),
    )
    segments = _collect_segment_turns(
        turns, call_function("div", turn, lit(segment_turns)), flattened
    )

    pieces = flatten(
        transform("turns", lambda turn_struct: _wrap_turn(turn_struct, template))
    )
    layout_df = segments.withColumn("pieces", pieces).withColumn(
        "layout", _compute_layout(col("pieces"), template)
    )
    placeholders_df = layout_df.withColumn(
        "placeholders",
        map_from_arrays("layout.attachments.piece", "layout.attachments.placeholder"),
    )
    texts = transform(
        "pieces",
        lambda piece, index: coalesce(piece["literal"], col("placeholders")[index]),
    )
    return placeholders_df.select(
        "conv_id",
        "segment",
        "is_whole",
        "n_turns",
        array_join(texts, "").alias("formatted"),
        "layout.loss_spans",
        transform(
            "layout.attachments", lambda attachment: attachment.dropFields("piece")
        ).alias("attachments"),
        "layout.expanded_tokens",
    )


def _collect_segment_turns(
    turns: DataFrame, segment: Column, flattened: Column
) -> DataFrame:
    """Collect the sorted ``turns`` of each segment.

    Each turn outside segment 0 adds a sentinel row to segment 0, used only to compute ``is_whole``.
    """
    segmented_df = turns.select(
        "conv_id", segment.alias("segment"), flattened.alias("flattened")
    )
    is_first_segment = col("segment").eqNullSafe(0)
    sentinel_df = segmented_df.where(~is_first_segment).select(
        "conv_id", lit(0).alias("segment")
    )
    grouped = segmented_df.unionByName(sentinel_df, allowMissingColumns=True).groupBy(
        "conv_id", "segment"
    )
    return grouped.agg(
        sort_array(collect_list("flattened")).alias("turns"),
        count("flattened").alias("n_turns"),
        every(is_first_segment & isnotnull("flattened")).alias("is_whole"),
    ).where(col("n_turns") > 0)


def _wrap_turn(turn: Column, template: ChatTemplate) -> Column:
    """Wrap a turn's pieces in its start and end markers, and add a ``trained`` flag to each piece."""
    header = concat(
        lit(template.turn_start), template.escape(turn["role"]), lit(template.role_end)
    )
    is_trained = turn["role"].isin(*template.trained_roles)
    content = transform(
        turn["pieces"],
        lambda x: x.withField("trained", is_trained & x["literal"].isNotNull()),
    )
    return concat(_build_marker(header), content, _build_marker(lit(template.turn_end)))


def _build_marker(text: Column) -> Column:
    return array(
        _build_piece(lit("marker"), text, lit(None), lit(0)).withField(
            "trained", lit(False)
        )
    )


_LAYOUT_SCHEMA = """struct<
    piece: int, length: long, expanded_tokens: long, loss_spans: array<struct<start: long, end: long>>,
    attachments: array<struct<piece: int, placeholder: string, kind: string, uri: string, tokens: long, start: long>>
>"""


def _compute_layout(pieces: Column, template: ChatTemplate) -> Column:
    """Number the attachments and compute attachment offsets and loss spans in a single pass over the pieces."""

    def add_piece(acc: Column, piece: Column) -> Column:
        start = acc["length"]
        spans = acc["loss_spans"]
        attachments = acc["attachments"]
        label = concat_ws("_", piece["kind"], (size(attachments) + 1).cast("string"))
        placeholder = concat(
            lit(template.placeholder_start), label, lit(template.placeholder_end)
        )
        end = start + length(coalesce(piece["literal"], placeholder))
        attachment = struct(
            acc["piece"],
            placeholder,
            piece["kind"],
            piece["uri"],
            piece["tokens"],
            start,
        )
        update = _state(0, 0, 0, array(struct(start, end)), array(attachment))
        return _state(
            acc["piece"] + 1,
            end,
            acc["expanded_tokens"] + piece["tokens"],
            when(
                piece["trained"] & (end > start), concat(spans, update["loss_spans"])
            ).otherwise(spans),
            when(
                piece["literal"].isNull(), concat(attachments, update["attachments"])
            ).otherwise(attachments),
        )

    return aggregate(pieces, _state(0, 0, 0, array(), array()), add_piece)


def _state(*fields: Column | int) -> Column:
    return struct(*map(lit, fields)).cast(_LAYOUT_SCHEMA)
