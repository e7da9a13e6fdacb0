"""Chat formatting with typed content parts.

A turn is a list of parts. Text is written out; an image, audio clip or document
becomes a numbered placeholder, and what it refers to is recorded beside the
text with the number of tokens it will expand to. A turn reads

    <|turn|>role<|says|>content<|end|>

Inside roles, texts and kinds a backslash stands before every backslash and bar, so
no text can imitate a marker, not even together with its neighbours, and
``unescape`` gives it back exactly. Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PART_TYPE = "array<struct<kind:string,text:string,uri:string,units:int>>"
# Tokens that one unit expands to: an image tile, a second of audio, a document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def text_part(text: Column) -> Column:
    """A message that is only text, as a list of one part."""
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                    F.lit(None).cast("int").alias("units"))
    return F.array(part).cast(PART_TYPE)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _expanded(part: Column) -> Column:
    size = F.coalesce(*[F.when(part["kind"] == kind, F.lit(n)) for kind, n in UNIT_TOKENS.items()], F.lit(0))
    return size * F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(0))


def format_chats(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``(conv, formatted, loss_spans, attachments, expanded_tokens)``.

    ``parts`` has the type ``PART_TYPE``. ``loss_spans`` are the start (from 0)
    and length, in code points, of what ``learn_role`` says. ``attachments`` are
    listed in placeholder order as ``(turn_no, number, kind, uri, tokens)`` and
    numbered from 1 within their turn.

    Turns are ordered by ``turn``, nulls last, ties by role and then by content. Null roles,
    texts and part lists are empty; a part without a kind is text, and an unknown
    kind is an attachment of 0 tokens. Repeated rows are repeated turns. A
    conversation is one string, so it has to fit in a task.
    """
    listed = F.coalesce(F.col(parts), F.array().cast(PART_TYPE))
    listed = F.filter(listed, lambda p: p.isNotNull())
    rows = turns.select(F.col(conv).alias("_conv"), F.col(turn).alias("_turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("_role"), listed.alias("_parts"))
    attached = F.filter("_parts", lambda p: ~_is_text(p))
    # How many attachments come before each part numbers its placeholder.
    number = lambda i: F.size(F.filter(F.slice("_parts", F.lit(1), i + 1), lambda p: ~_is_text(p)))
    visited = F.transform("_parts", lambda p, i: F.when(_is_text(p), escape(F.coalesce(p["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), escape(p["kind"]), F.lit(":"), number(i).cast("string"), F.lit("|>"))))
    rows = rows.select("_conv", "_turn", "_role", F.concat_ws("", visited).alias("_content"), F.transform(
        attached, lambda p, i: F.struct((i + 1).alias("number"), p["kind"].alias("kind"), p["uri"].alias("uri"),
                                        _expanded(p).alias("tokens"))).alias("_attached"))
    head = F.concat(F.lit(TURN), escape(F.col("_role")), F.lit(SAYS))
    rows = rows.withColumns({"_head": F.length(head), "_text": F.concat(head, "_content", F.lit(END))})
    order = Window.partitionBy("_conv").orderBy(F.col("_turn").asc_nulls_last(), "_role", "_content", F.hash("_attached"))
    rows = rows.withColumns({"_no": F.row_number().over(order), "_end": F.sum(F.length("_text").cast("long")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    span = F.struct((F.col("_end") - F.length("_text") + F.col("_head")).alias("start"),
                    F.length("_content").cast("long").alias("length"))
    one = F.struct("_no", "_text", F.when(F.col("_role") == learn_role, span).alias("span"), "_attached")
    chats = rows.groupBy("_conv").agg(F.array_sort(F.collect_list(one)).alias("turns"))
    attachments = F.flatten(F.transform("turns", lambda t: F.transform(t["_attached"], lambda a: F.struct(
        t["_no"].alias("turn_no"), a["number"].alias("number"), a["kind"].alias("kind"), a["uri"].alias("uri"),
        a["tokens"].alias("tokens")))))
    return chats.select(
        F.col("_conv").alias(conv),
        F.concat_ws("", F.transform("turns", lambda t: t["_text"])).alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("expanded_tokens"),
    )


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation, as ``array<struct<role,text>>`` with placeholders left in the text."""
    pieces = F.split(formatted, r"<\|end\|>")
    turns = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring_index(t, SAYS, 1), TURN, -1)).alias("role"),
        unescape(F.substring_index(t, SAYS, -1)).alias("text")))


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, end to end and unescaped."""
    return F.concat_ws("", F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations ``(conv_id, turn, role, text)`` and describe what reading them back gives:
    turns and their digest, the text that a model learns from and its digest, and the formatted length."""
    chats = format_chats(conversations.withColumn("parts", text_part(F.col("text"))))
    read = chats.select("conv_id", "formatted", parse_chat(F.col("formatted")).alias("turns"),
                        learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    spoken = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
