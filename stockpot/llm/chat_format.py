"""Formatting conversations with typed content parts as training text, in built-in functions only.

A turn is written as ``<|im_start|>role<|im_sep|>content<|im_end|>`` and a line break. Its parts are
separated by line breaks: text stays text, and an image, audio clip or document becomes a
placeholder such as ``<|image|>``. Inside texts and roles, ``<|`` is escaped with a backslash
between the two characters, so no input can forge a marker and every input can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from stockpot.operators.ordered import OrderedGroups
from stockpot.scratch import materialize_table

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"

PART = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"

_MEDIA = "struct<type string, uri string, tokens bigint>"
_LAYOUT = (
    "struct<chars bigint, loss_spans array<struct<start bigint, length bigint>>, "
    "attachments array<struct<start bigint, type string, uri string, tokens bigint>>>"
)


@dataclass(frozen=True)
class PartVisitor:
    """Turns a content part into the text that stands for it and, for media, an attachment.

    An attachment's ``tokens`` are what the model's encoder expands its placeholder into. They are
    at least 1, also when the part's size is missing or absurd. Override a ``visit_`` method to
    count for another encoder.
    """

    image_patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    document_tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A part without one is text."""
        kind = coalesce(part.type, lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _piece(escape(part.text))

    def visit_image(self, part: Column) -> Column:
        across, down = (greatest(part[side], lit(0)) for side in ("width", "height"))
        patches = ceil(across / self.image_patch_pixels) * ceil(
            down / self.image_patch_pixels
        )
        return _placeholder("image", part, patches)

    def visit_audio(self, part: Column) -> Column:
        frames = ceil(part.seconds * self.audio_tokens_per_second)
        return _placeholder("audio", part, frames)

    def visit_document(self, part: Column) -> Column:
        tokens = part.pages.cast("bigint") * self.document_tokens_per_page
        return _placeholder("document", part, tokens)

    def visit_unknown(self, part: Column) -> Column:
        return _placeholder("attachment", part, lit(1))


def text_parts(text: Column) -> Column:
    """The ``parts`` of a turn that is plain text."""
    part = struct(lit("text"), text, *[lit(None)] * 5)
    return array(part.cast(PART))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    *,
    trained_role: str = "assistant",
    train_on_end: bool = False,
    turns_per_segment: int = 256,
) -> DataFrame:
    """Format rows ``(conv_id, turn, role, parts)``, where ``parts`` is an array of ``PART``.

    Returns one row per ``conv_id``, ``segment`` and ``section``, and a conversation's rows join up
    to its whole text. The segment is ``turn // turns_per_segment``. Its section is 0, and more
    follow only where missing or repeated numbers overfill it. So no row has more turns than that.

    ``formatted`` holds ``n_turns`` turns. ``loss_spans`` cover the texts of ``trained_role``, and
    with ``train_on_end`` its end markers. ``attachments`` lists the placeholders in order, and
    ``attachment_tokens`` adds up their tokens. Positions count code points from 0.

    Null roles, texts and part lists are empty. Every row is a turn, also a repeated one. Turns with
    the same number are ordered by role and content, and those without one come last, in the null
    segment. Rows without ``conv_id`` form one conversation. Other columns are dropped.
    """
    trained = col("role").eqNullSafe(trained_role)

    def pieces_of(part: Column, position: Column) -> Column:
        piece = visitor.visit(part)
        piece = piece.withField("trained", trained & piece.media.isNull())
        return when(position == 0, array(piece)).otherwise(
            array(_piece(lit("\n")), piece)
        )

    pieces = concat(
        array(_piece(concat(lit(START), escape(col("role")), lit(SEPARATOR)))),
        coalesce(flatten(transform("parts", pieces_of)), array()),
        array(_piece(lit(END)).withField("trained", trained & lit(train_on_end))),
        array(_piece(lit("\n"))),
    )
    role = coalesce("role", lit("")).alias("role")
    visited = turns.select(
        "conv_id",
        floor(col("turn") / turns_per_segment).alias("segment"),
        struct("turn", role, pieces.alias("pieces")).alias("turn"),
    )
    segments = (
        _assign_sections(visited, turns_per_segment)
        .groupBy("conv_id", "segment", "section")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            F.count("*").alias("n_turns"),
        )
        .withColumn("pieces", flatten("turns.pieces"))
    )
    empty = struct(lit(0), array(), array()).cast(_LAYOUT)
    laid_out = segments.select(
        "conv_id",
        "segment",
        "section",
        "n_turns",
        array_join("pieces.text", "").alias("formatted"),
        inline(array(aggregate("pieces", empty, _advance_layout))),
    )
    tokens = aggregate(
        "attachments.tokens", lit(0).cast("bigint"), lambda total, n: total + n
    )
    return laid_out.drop("chars").withColumn("attachment_tokens", tokens)


def escape(text: Column) -> Column:
    """Break every ``<|`` with a backslash, and add one more where it is broken already."""
    return regexp_replace(coalesce(text, lit("")), r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def read_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of ``(role, content)``."""
    bodies = array_remove(
        split(formatted, f"{re.escape(START)}|{re.escape(END)}\n"), ""
    )
    return transform(
        bodies,
        lambda body: struct(
            unescape(substring_index(body, SEPARATOR, 1)).alias("role"),
            unescape(substring_index(body, SEPARATOR, -1)).alias("content"),
        ),
    )


def read_spans(formatted: Column, spans: Column) -> Column:
    """The unescaped text under each of the ``spans``."""
    return transform(
        spans,
        lambda span: unescape(
            formatted.substr((span.start + 1).cast("int"), span["length"].cast("int"))
        ),
    )


def _assign_sections(turns: DataFrame, size: int) -> DataFrame:
    """Add the ``section`` that cuts the turns of each segment, in order, into runs of ``size``.

    Only overfull segments are sorted for this, and each is spread over many tasks. Equal turns are
    counted first, so they need no arbitrary order that a retried task could change.
    """
    keys = ["conv_id", "segment"]
    key = struct(*keys)
    count = col("count")
    section = col("section")
    uncut = turns.withColumn("section", lit(0).cast("bigint"))
    overfull = (
        turns.groupBy(*keys).count().where(count > size).select(key.alias("overfull"))
    )
    overfull = materialize_table(overfull, "segments")
    listed = key == col("overfull")
    if overfull.isEmpty():
        return uncut

    distinct = turns.join(overfull, listed, "left_semi").groupBy(*keys, "turn").count()
    placed = (
        OrderedGroups.of(distinct, keys, ["turn"]).preceding(before=(F.sum, count)).rows
    )
    start = zeroifnull("before")
    sections = sequence(floor(start / size), floor((start + count - 1) / size))
    copies = least(start + count, (section + 1) * size) - greatest(
        start, section * size
    )
    cut = placed.withColumn("section", explode(sections)).select(
        *keys,
        "section",
        explode(array_repeat("turn", copies.cast("int"))).alias("turn"),
    )
    return uncut.join(overfull, listed, "left_anti").unionByName(cut)


def _piece(text: Column, media: Column | None = None) -> Column:
    """A stretch of formatted text that is not trained on."""
    media = lit(None) if media is None else media
    return struct(
        text.alias("text"),
        lit(False).alias("trained"),
        media.cast(_MEDIA).alias("media"),
    )


def _placeholder(name: str, part: Column, tokens: Column) -> Column:
    plausible = greatest(tokens.try_cast("int"), lit(1))
    return _piece(lit(f"<|{name}|>"), struct(part.type, part.uri, plausible))


def _advance_layout(layout: Column, piece: Column) -> Column:
    """Advance past one piece, noting where it starts if it is trained on or a placeholder."""
    start = layout.chars
    length = F.length(piece.text).cast("bigint")
    media = piece.media

    def appended(name: str, wanted: Column, **fields: Column) -> Column:
        entry = struct(
            start.alias("start"), *(c.alias(field) for field, c in fields.items())
        )
        return when(wanted, array_append(layout[name], entry)).otherwise(layout[name])

    spans = appended("loss_spans", piece.trained & (length > 0), length=length)
    attachments = appended(
        "attachments",
        media.isNotNull(),
        type=media.type,
        uri=media.uri,
        tokens=media.tokens,
    )
    return struct(start + length, spans, attachments).cast(_LAYOUT)
