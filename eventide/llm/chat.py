r"""Format conversations as single training texts with a loss mask.

The template marks each turn as ``<|turn|>role<|text|>body<|end|>``. Control
strings inside roles and texts, of this template or of other common ones, get a
backslash after their first character, and those that already have backslashes
get one more; taking one away restores the text exactly.

A turn's body comes from its content parts: text parts are copied, while
image, audio and document parts each become a placeholder, in order, with the
attachment's reference and the number of tokens it will expand to recorded
beside the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LOSS_ROLE = "assistant"
#: What follows ``<`` or ``[`` in control strings.
CONTROL = r"(\||/?s>|/?SYS>|/?INST\])"
#: Tokens that one unit of an attachment's ``amount`` expands to: pixels, seconds and pages.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 600.0}
#: Type of the optional column ``parts``.
PARTS_TYPE = "array<struct<kind: string, text: string, ref: string, amount: double>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def flatten_part(part: Column) -> Column:
    """The text that stands for one content part; parts of unknown kinds count as text."""
    attached = part["kind"].isin(*TOKENS_PER_UNIT)
    return F.when(attached, F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))


def attachment(part: Column) -> Column:
    """Kind, reference and token count of an attached part; an unknown amount counts as one token."""
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair]), part["kind"])
    tokens = F.greatest(F.lit(1), F.ceil(F.coalesce(part["amount"], F.lit(0.0)) * rate)).cast("bigint")
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One text per conversation from rows of ``conv_id, turn, role, text`` and, optionally, ``parts``.

    Returns ``conv_id``, ``formatted``, ``loss`` (start and end, in code points,
    of each assistant body), ``attachments`` (kind, ref and tokens, in order)
    and ``attachment_tokens``. A turn whose ``parts`` is null has its text as
    its only part. Turns are ordered by ``turn``, then role and body; null roles
    and texts count as empty, repeated rows are kept, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    parts = F.array(F.struct(F.lit("text").alias("kind"), F.col("text").cast("string").alias("text"),
                             F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("amount")))
    if "parts" in turns.columns:
        parts = F.coalesce(F.col("parts").cast(PARTS_TYPE), parts)
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), parts.alias("parts")).select(
        "conv_id", "turn", "role",
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"),
        F.array_join(F.transform("parts", flatten_part), "").alias("body"),
        F.transform(F.filter("parts", lambda p: p["kind"].isin(*TOKENS_PER_UNIT)), attachment).alias("attached"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("head") + F.length("body") + len(END)
    end = F.sum(length).over(order) - len(END)
    rows = rows.select(
        "conv_id", end.alias("end"), "role", F.length("body").alias("size"),
        F.concat("head", "body", F.lit(END)).alias("piece"), "attached")
    turn = F.struct("end", "piece", "size", "role", "attached")
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    mask = F.transform(F.filter("turns", lambda t: t["role"] == LOSS_ROLE),
                       lambda t: F.struct((t["end"] - t["size"]).alias("start"), t["end"].alias("end")))
    attachments = F.flatten(F.col("turns.attached"))
    return chats.select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"), mask.alias("loss"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text as ``array<struct<role, text>>``, unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != "")
    role = lambda p: F.substring_index(p, TEXT, 1)
    body = lambda p: F.substr(p, F.length(role(p)) + len(TEXT) + 1,
                              F.length(p) - F.length(role(p)) - len(TEXT) - len(END))
    return F.transform(pieces, lambda p: F.struct(unescape(role(p)).alias("role"), unescape(body(p)).alias("text")))


def digest_chats(chats: DataFrame) -> DataFrame:
    """Digests of formatted conversations: of all turns as parsed, and of the text under the loss mask."""
    said = F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.transform("loss", lambda s: unescape(
        F.substr("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return chats.select(
        "conv_id", said.alias("said"), F.array_join(learnt, "").alias("learnt"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "attachment_tokens",
    ).select(
        "conv_id", F.size("said").cast("bigint").alias("n_turns"), F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars", "attachment_tokens")
