r"""Conversations as training text, with a mask of what a model learns from.

A message has typed content parts. A visitor turns each into text: text parts
are escaped, image, audio and document parts become one placeholder each, and
their references and the tokens they will expand to are recorded in order.

Every turn reads ``<|im_start|>role\ncontent<|im_end|>\n``. Control strings begin
with ``<|``. Inside texts that is written ``<\|``, and each text that already
looks like an escape gets one more backslash, so escaping can be undone exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"

#: Type of a content part. Only what its kind needs is read.
PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
_ATTACHMENT = "struct<turn:bigint,kind:string,uri:string,tokens:bigint>"


@dataclass(frozen=True)
class Attachment:
    """The placeholder of a kind of part, and how many tokens a part expands to."""

    placeholder: str
    tokens: Callable[[Column], Column]


def _tiles(pixels: Column) -> Column:
    return F.ceil(F.coalesce(pixels, F.lit(0)) / 28)


#: An image has a token for each tile of 28 pixels, audio 25 a second, a document 1,000 a page.
ATTACHMENTS = {
    "image": Attachment("<|image|>", lambda p: _tiles(p["width"]) * _tiles(p["height"])),
    "audio": Attachment("<|audio|>", lambda p: F.ceil(F.coalesce(p["seconds"], F.lit(0.0)) * 25)),
    "document": Attachment("<|document|>", lambda p: F.coalesce(p["pages"], F.lit(0)).cast("long") * 1000),
}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A text as a content part."""
    return F.from_json(F.lit("{}"), PART).withField("kind", F.lit("text")).withField("text", text)


def _content(parts: Column) -> Column:
    """The content that the parts make up: placeholders, and the texts between them escaped.

    Neighbouring texts are escaped as one, as a control string may begin in one and end in the next.
    """
    placeholder = F.lit(None).cast("string")

    def visit(content: Column, part: Column) -> Column:
        shown = placeholder
        for kind, attachment in ATTACHMENTS.items():
            shown = F.when(part["kind"] == kind, F.lit(attachment.placeholder)).otherwise(shown)
        text = F.concat(content["text"], F.coalesce(part["text"], F.lit("")))
        return F.struct(
            F.when(shown.isNull(), content["done"]).otherwise(F.concat(content["done"], escape(content["text"]), shown)).alias("done"),
            F.when(shown.isNull(), text).otherwise("").alias("text"),
        )

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, nothing, visit, lambda content: F.concat(content["done"], escape(content["text"])))


def _reference(turn: Column, part: Column) -> Column:
    tokens = F.lit(0).cast("long")
    for kind, attachment in ATTACHMENTS.items():
        tokens = F.when(part["kind"] == kind, attachment.tokens(part).cast("long")).otherwise(tokens)
    return F.struct(turn.cast("long").alias("turn"), part["kind"].alias("kind"), part["uri"].alias("uri"), tokens.alias("tokens")).cast(_ATTACHMENT)


def format_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation from ``messages`` (``conv_id``, ``turn``, ``role``, ``parts``: an array of ``PART``).

    ``segments`` are the pieces of the training text in order, each with
    ``learned``: whether it is under the loss mask, as the content of the learned
    role is. ``attachments`` lists the placeholders' parts. Turns that repeat a
    number are ordered by role and content; null roles, parts and texts count as
    empty. Messages without ``conv_id`` form one conversation.
    """
    role = F.coalesce("role", F.lit(""))
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    attached = F.filter(parts, lambda p: p["kind"].isin(*ATTACHMENTS))
    # every message is rendered where it is read; only the finished pieces meet
    turns = messages.select(
        "conv_id",
        F.struct(
            "turn",
            F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(NEW_LINE)), F.lit("\n")).alias("head"),
            _content(parts).alias("content"),
            (role == learned_role).alias("learned"),
            F.transform(attached, lambda p: _reference(F.col("turn"), p)).alias("attachments"),
        ).alias("turn"),
    )

    def pieces(turn: Column) -> Column:
        piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
        no = F.lit(False)
        return F.array(piece(turn["head"], no), piece(turn["content"], turn["learned"]), piece(F.lit(END + "\n"), no))

    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        "conv_id",
        F.flatten(F.transform("turns", pieces)).alias("segments"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    )


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a training text as an array of ``role`` and ``text``."""

    def turn(piece: Column) -> Column:
        role = F.replace(F.substring_index(piece, "\n", 1), F.lit(NEW_LINE), F.lit("\n"))
        content = F.regexp_extract(piece, r"(?s)^[^\n]*+\n(.*)<\|im_end\|>\n$", 1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(F.filter(F.split(text, r"<\|im_start\|>"), lambda _, i: i > 0), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of the turns and of the learned text, both read back from the formatted text."""
    read = formatted.select("conv_id", training_text(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned"), "attachments")
    read = read.withColumn("turns", read_turns(F.col("text")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )
