"""Chat turns as training text, with a mask of what the model learns to say.

A :class:`ChatTemplate` declares how turns are marked, which role may follow
which, and whose texts count in the loss.  The roles are the states of a small
machine: each turn moves it on, and a turn that may not follow the one before it
is flagged.  All steps are DataFrame operations.

Texts may hold the template's own control strings.  All of these start with
``<|``, so every ``<|`` of a text gets a backslash in between, one more if it has
some already; taking one away restores the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class Role:
    """``after``: the roles that this one may follow, START for the first turn.
    ``loss``: whether its texts count in the loss.  ``last``: whether a
    conversation may end with it."""

    after: tuple[str, ...]
    loss: bool = False
    last: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Each turn reads ``opening``, role, a line break, text, ``closing``."""

    roles: dict[str, Role] = field(
        default_factory=lambda: {
            "system": Role(after=(START,)),
            "user": Role(after=(START, "system", "assistant")),
            "assistant": Role(after=("user", "tool"), loss=True, last=True),
            "tool": Role(after=("assistant", "tool")),
        }
    )
    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    line_break: str = "<|line_break|>"

    def __post_init__(self):
        if not all(s.startswith("<|") for s in (self.opening, self.closing, self.line_break)):
            raise ValueError("control strings must start with <|")


def escape(text: Column) -> Column:
    """The text without any ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each turn, without gathering conversations.

    Returns ``id_col``, ``position`` (from 1, by ``turn_col``), ``role``,
    ``segments`` (structs of ``text`` and ``loss``) and ``in_order``.  A NULL turn
    number comes first; equal ones are ordered by role, then text, and repeated
    rows are turns of their own.  NULL roles and texts count as empty, and rows
    with a NULL id form one conversation.  Roles that the template doesn't know
    are formatted like others, but never in order.  Other columns are left out.
    An empty table gives an empty result.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumns({"position": F.row_number().over(order), "before": F.lag("role").over(order)})

    in_order = F.lit(False)
    for name, role in template.roles.items():
        follows = F.when(F.col("before").isNull(), START in role.after).otherwise(F.col("before").isin(*role.after))
        in_order |= (F.col("role") == name) & follows
    marked = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(template.line_break))
    learned = F.col("role").isin(*[name for name, role in template.roles.items() if role.loss])
    segments = [(F.concat(F.lit(template.opening), marked, F.lit("\n")), F.lit(False)), (escape(F.col("text")), learned), (F.lit(template.closing), F.lit(False))]
    return rows.select(
        F.col("id").alias(id_col),
        "position",
        "role",
        F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments]).alias("segments"),
        in_order.alias("in_order"),
    )


def join_turns(formatted: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id") -> DataFrame:
    """One row for each conversation of :func:`format_turns`: its ``segments`` in
    order, and ``valid``: every turn is in order, and the last may be the last.

    A conversation is one training text here, so it must fit into one row.
    """
    turns = F.array_sort(F.collect_list(F.struct("position", "role", "in_order", "segments")))
    last = F.element_at("turns", -1)["role"].isin(*[name for name, role in template.roles.items() if role.last])
    return formatted.groupBy(id_col).agg(turns.alias("turns")).select(
        id_col,
        F.flatten(F.col("turns.segments")).alias("segments"),
        (F.forall("turns", lambda t: t["in_order"]) & last).alias("valid"),
    )


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.split(text, re.escape(template.closing))

    def turn(part: Column) -> Column:
        rest = F.substr(part, F.lit(len(template.opening) + 1))
        role = F.substring_index(rest, "\n", 1)
        return F.struct(
            unescape(F.replace(role, F.lit(template.line_break), F.lit("\n"))).alias("role"),
            unescape(F.substr(rest, F.length(role) + 2)).alias("text"),
        )

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations, and report what reading them back gives.

    Returns per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role,
    line break, text, line break for each turn), ``loss_chars`` and
    ``loss_sha256`` (of all text in the loss, unescaped), ``formatted_chars`` and
    ``valid``.
    """
    rows = join_turns(format_turns(turns, template), template)
    rows = rows.withColumn("formatted", F.array_join("segments.text", ""))
    rows = rows.withColumn("loss", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""))
    rows = rows.withColumn("turns", read_turns(F.col("formatted"), template))
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
