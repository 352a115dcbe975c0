"""Conversations as training text: typed parts, turn markers, escapes and the loss mask.

A message is a list of parts: text, images, audio clips and documents.  Each
attachment becomes a numbered placeholder in reading order, with a reference to
its source and the number of tokens it will take up in the model's input.

Turns are marked ``<|im_start|>role`` and ``<|im_end|>``.  Strings that a
tokenizer could take for markers get a backslash after their first character
when they occur inside a text, and one backslash more if they already had some,
so that reading back is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Strings that steer chat models and must not arise from a text; ``<|`` begins all markers of this template.
CONTROLS = ["<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

#: Message parts: text has ``text``; images have width and height in pixels, audio has seconds, documents have pages.
PARTS = "array<struct<kind string, text string, source string, width int, height int, seconds double, pages int>>"

#: Input tokens of attachments: an image's per tile of 512 x 512 pixels and once more, audio's per second, documents' per page.
IMAGE_TILE, IMAGE_TOKENS, AUDIO_TOKENS, PAGE_TOKENS = 512, 170, 25, 600

_INSIDE = "|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROLS)
_ESCAPED = "|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS)


def escape(text: Column) -> Column:
    """The text without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(text, _INSIDE, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "")


def _attachment_tokens(part: Column) -> Column:
    """The input tokens that an attachment takes up; unknown sizes count as the least."""
    tiles = F.ceil(F.coalesce(part["width"], F.lit(1)) / IMAGE_TILE) * F.ceil(F.coalesce(part["height"], F.lit(1)) / IMAGE_TILE)
    return (
        F.when(part["kind"] == "image", (tiles + 1) * IMAGE_TOKENS)
        .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(1.0)) * AUDIO_TOKENS))
        .when(part["kind"] == "document", F.coalesce(part["pages"], F.lit(1)) * PAGE_TOKENS)
        .otherwise(0)
        .cast("long")
    )


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _visit(parts: Column) -> Column:
    """The parts as one formatted ``content``, and the ``attachments`` with their kind, source and tokens.

    Texts are escaped only where an attachment or the message ends them: two that
    follow each other could make up a control string that neither holds.
    """
    known = F.filter(F.coalesce(parts, F.array().cast(PARTS)), lambda part: part.isNotNull())
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"), F.lit(0).alias("number"))

    def add(so_far: Column, part: Column) -> Column:
        number = so_far["number"] + 1
        kind = F.regexp_replace(part["kind"], r"[^\p{L}\p{N}_-]", "_")  # so that no kind can end its placeholder
        placeholder = F.format_string("<|%s_%d|>", kind, number)
        longer = F.struct(so_far["done"].alias("done"), F.concat(so_far["text"], F.coalesce(part["text"], F.lit(""))).alias("text"), so_far["number"].alias("number"))
        closed = F.struct(F.concat(so_far["done"], escape(so_far["text"]), placeholder).alias("done"), F.lit("").alias("text"), number.alias("number"))
        return F.when(_is_text(part), longer).otherwise(closed)

    content = F.aggregate(known, start, add, lambda end: F.concat(end["done"], escape(end["text"])))
    attachments = F.transform(
        F.filter(known, lambda part: ~_is_text(part)), lambda part: F.struct(part["kind"].alias("kind"), part["source"].alias("source"), _attachment_tokens(part).alias("tokens"))
    )
    return F.struct(content.alias("content"), attachments.alias("attachments"))


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` as pieces of their conversation's training text, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PARTS``).
    A conversation's text is its pieces ``formatted`` in the order of ``place``.
    ``loss_from`` and ``loss_to`` bound, in code points of the piece, what the
    model learns to say: the content of assistant turns.  ``attachments`` lists
    placeholders' kinds, sources and tokens in order.

    A null role is an empty one, and null parts are no parts.  Rows that share a
    turn number are ordered by role and content; equal rows all stay.  Rows
    without a conversation id form one conversation.  Other columns are dropped.
    """
    visited = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), _visit(F.col("parts")).alias("visited"))
    # A line break ends the role, so one inside it is written as \n.
    role = escape(F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    spoken = F.col("role") == "assistant"
    pieces = visited.select("conv_id", "turn", "role", head.alias("head"), "visited.content", "visited.attachments")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    return pieces.select(
        "conv_id",
        F.row_number().over(in_order).alias("place"),
        F.concat("head", "content", F.lit(CLOSE)).alias("formatted"),
        F.when(spoken, F.length("head")).alias("loss_from"),
        F.when(spoken, F.length("head") + F.length("content")).alias("loss_to"),
        "attachments",
    )


def turns_in(formatted: Column) -> Column:
    """The turns that the markers of a formatted text bound, as an array of ``role`` and ``text``.

    Works on a piece as on a whole conversation's joined pieces.  Placeholders
    stay in the text as they are.
    """

    def turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(role) + 2, F.length(body))
        # A doubled backslash is one of the role's own, a single one starts a line break.
        plain = F.array_join(F.transform(F.split(unescape(role), r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")
        return F.struct(plain.alias("role"), unescape(text).alias("text"))

    opened = F.split(formatted, re.escape(OPEN))
    return F.transform(F.slice(opened, 2, F.size(opened)), lambda part: turn(F.substring_index(part, CLOSE, 1)))


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns back from formatted pieces: ``role``, ``text`` and ``learned``, the text under the loss mask."""
    learned = F.substring(F.col("formatted"), F.col("loss_from") + 1, F.col("loss_to") - F.col("loss_from"))
    read = formatted.select("conv_id", "place", F.length("formatted").alias("chars"), unescape(learned).alias("learned"), F.posexplode(turns_in(F.col("formatted"))).alias("at", "turn"))
    first = lambda name: F.when(F.col("at") == 0, F.col(name))  # counts once, however many turns a piece has
    return read.select("conv_id", "place", F.coalesce(first("chars"), F.lit(0)).alias("chars"), "turn.role", "turn.text", first("learned").alias("learned"))


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a sorted partition; holds the hashes of one at a time."""
    names = [field.partition(" ")[0] for field in _DIGESTS.split(", ")]
    current, turns, loss, counts, done = None, None, None, None, []

    def close() -> list[tuple]:
        return [] if turns is None else [(current[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=names)

    for batch in batches:
        for conversation, chars, role, text, learned in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "chars", "role", "text", "learned"))):
            if current != (conversation,):
                done += close()
                current, turns, loss, counts = (conversation,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            turns.update(f"{role}\n{text}\n".encode())
            loss.update((learned or "").encode())
            counts = [counts[0] + 1, counts[1] + len(learned or ""), counts[2] + chars]
        yield batch_of(done)
        done = []
    yield batch_of(close())


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """One row per conversation: turns, digests of what reads back from its pieces, and lengths in code points.

    A conversation's pieces pass through one task in order, which keeps running
    hashes only: however long a conversation is, none is held whole.
    """
    turns = read_turns(formatted).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return turns.mapInArrow(_digest, _DIGESTS)
