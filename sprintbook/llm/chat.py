"""Format conversations as training text, with a loss flag for each piece of it.

A template says how each role's turns are marked, which roles may follow which, and whose
words are learned. Texts may hold anything: what looks like a mark inside a text is escaped,
and the escape is undone on reading. Everything here is made of built-in functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """States are the roles; a conversation is valid if each turn may follow the one before."""

    start: tuple[str, ...]
    after: dict[str, tuple[str, ...]]
    final: tuple[str, ...]
    learned: tuple[str, ...]


#: A system turn may open; then user and assistant take turns, and the assistant ends.
TEMPLATE = Template(start=("system", "user"), after={"system": ("user",), "user": ("assistant",), "assistant": ("user",)},
                    final=("assistant",), learned=("assistant",))
OPEN, NAMED, CLOSE = "<|", "|>\n", "<|end|>\n"


def escape(text: Column) -> Column:
    """Break every opening mark in a text by a backslash; marks so broken before get one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(turns: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns (conv_id, segments array<struct<text,loss>>, formatted string, valid boolean). The
    segments joined are ``formatted``; those with ``loss`` are the texts to learn. Turns are
    ordered by number, equal ones by role and text; repeated rows are turns of their own. A
    null text or role is empty. Conversations with turns out of order are formatted all the
    same and marked as not valid. Rows without a conv_id form one conversation. Other columns
    are not read. The text of a conversation is one value, so it must fit one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    allowed = [f"{a}>{b}" for a, follow in {"": template.start, **template.after}.items() for b in follow]
    roles = F.col("turns.role")
    before = F.concat(F.array(F.lit("")), F.slice(roles, 1, F.size(roles) - 1))
    steps = F.zip_with(before, roles, lambda a, b: F.concat(a, F.lit(">"), b).isin(allowed))
    valid = F.forall(steps, lambda x: x) & F.element_at(roles, -1).isin(*template.final)

    def piece(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit(NAMED)), F.lit(False)),
        piece(escape(t["text"]), t["role"].isin(*template.learned)),
        piece(F.lit(CLOSE), F.lit(False)))))
    return chats.select("conv_id", segments.alias("segments"), valid.alias("valid")).select(
        "conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "valid")


def read_chats(formatted: Column) -> Column:
    """The turns in a formatted conversation, as array<struct<role,text>>."""
    parts = F.split(formatted, r"<\|end\|>\n", -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda x: F.struct(
        F.url_decode(F.substring_index(F.substring(x, len(OPEN) + 1, 1 << 30), NAMED, 1)).alias("role"),
        unescape(F.substring(x, F.locate(NAMED, x) + len(NAMED), F.lit(1 << 30))).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each by what is read back from the result."""
    read = format_chats(turns).select("conv_id", "formatted", "valid", read_chats(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"), "valid")
