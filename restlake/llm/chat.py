"""Format conversations of typed content parts as training text.

Every turn becomes ``<|turn|>role<|text|>content<|end|>``.  A content part is
text, or an image, audio or document attachment, which becomes a placeholder
of its kind at its place in the turn; its reference and the number of tokens
it expands to are recorded in order.  Control strings inside texts and roles
get a backslash (``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``), so that no
text can open or close a turn and every text can be read back.

The formatted conversation is a list of segments.  Each segment says whether
its characters count in the loss: exactly the contents of assistant turns do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restlake.llm.frames import quoted

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Attachment kinds and the tokens that one of them expands to if it names no number.
ATTACHMENT_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PARTS = "array<struct<type:string,text:string,ref:string,tokens:long>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_part(text: Column) -> Column:
    """The content of a turn that is plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("tokens"))).cast(PARTS)


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*ATTACHMENT_TOKENS), F.lit(False))


def _written(content: Column) -> Column:
    """The parts as one string: placeholders of attachments between escaped text.

    Neighbouring texts are joined before they are escaped, as a control string
    may be spread over them.  Until then attachments stand between marks, and a
    mark within a text is doubled by a digit.
    """
    mark, said = "\x01", lambda part: F.coalesce(part["text"], F.lit(""))
    marked = lambda part: F.when(_is_attachment(part), F.concat(F.lit(mark + "1"), part["type"], F.lit(mark))).otherwise(
        F.replace(said(part), F.lit(mark), F.lit(mark + "0")))
    joined = escape(F.array_join(F.transform(content, marked), ""))
    several = F.replace(F.regexp_replace(joined, f"{mark}1([a-z]+){mark}", "<|$1|>"), F.lit(mark + "0"), F.lit(mark))
    only = F.get(content, F.lit(0))
    return F.when((F.size(content) == 1) & ~_is_attachment(only), escape(said(only))).otherwise(several)


def _tokens(part: Column) -> Column:
    known = F.lit(None).cast("long")
    for kind, tokens in ATTACHMENT_TOKENS.items():
        known = F.when(part["type"] == kind, tokens).otherwise(known)
    return F.coalesce(part["tokens"], known)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts") -> DataFrame:
    """One row per conversation: ``segments`` (text and loss flag),
    ``attachments`` (type, ref and tokens, in order) and ``attachment_tokens``.

    Turns come by turn number; equal numbers by role and content.  Null
    contents, texts and roles are empty; a null conversation id is a
    conversation of its own.  Repeated rows are turns like others.  Unknown
    part types count as text.
    """
    conv, number, who, content = quoted([conversation, turn, role, parts])
    content = F.coalesce(content.cast(PARTS), F.array().cast(PARTS))
    speaker = F.coalesce(who, F.lit(""))
    rows = turns.select(
        conv.alias("conversation"),
        F.struct(number.alias("turn"), escape(speaker).alias("role"), _written(content).alias("text"),
                 (speaker == "assistant").alias("loss"),
                 F.transform(F.filter(content, _is_attachment),
                             lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _tokens(p).alias("tokens"))).alias("attachments")
                 ).alias("said"))
    plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
    segments = lambda said: F.array(
        plain(F.concat(F.lit(TURN), said["role"], F.lit(TEXT))),
        F.struct(said["text"].alias("text"), said["loss"].alias("loss")),
        plain(F.lit(END)))
    told = rows.groupBy("conversation").agg(F.array_sort(F.collect_list("said")).alias("said"))
    return told.select(
        F.col("conversation").alias(conversation), F.flatten(F.transform("said", segments)).alias("segments"),
        F.flatten(F.transform("said", lambda s: s["attachments"])).alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))))


def formatted_text(segments: Column) -> Column:
    """The whole conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as they were."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.size(F.split(formatted, r"<\|turn\|>")))
    apart = lambda t: F.split(F.regexp_replace(t, r"<\|end\|>$", ""), r"<\|text\|>")
    return F.transform(turns, lambda t: F.struct(unescape(apart(t)[0]).alias("role"), unescape(apart(t)[1]).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text that counts in the loss, as it was, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
