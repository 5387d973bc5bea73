"""Format conversations for training, with a loss flag on every piece of text.

A template states how a turn is written, which roles are trained on and which
role may follow which. A finite-state machine over the roles says whether the
turns come in a valid order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles carry loss, and the states of the turn order.

    ``next_state`` maps a state and a role to the following state; a pair that
    is absent makes the conversation invalid. ``final_states`` may end one.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    next_state: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "instructed",
        ("start", "user"): "asked",
        ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })
    final_states: tuple[str, ...] = ("answered",)


CHATML = ChatTemplate()

# Inside texts no control string may appear. Each begins with "<|", so a "<", any backslashes
# and a "|" get one backslash more; taking one away restores the text.
_CONTROL, _ESCAPED = r"<(\\*)\|", r"<\\(\\*)\|"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"<$1|")


def _escape_role(role: Column) -> Column:
    """Roles end at a line break, so line breaks in them are written as %0A."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")),
                     F.lit("<"), F.lit("%3C"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")),
                     F.lit("%25"), F.lit("%"))


def _turn_order(roles: Column, template: ChatTemplate) -> Column:
    """The state after the last role, or NULL once a role may not follow."""
    moves = F.create_map(*(F.lit(x) for (state, role), to in template.next_state.items()
                           for x in (f"{state} {role}", to)))
    return F.aggregate(roles, F.lit("start"),
                       lambda state, role: F.try_element_at(moves, F.concat(state, F.lit(" "), role)))


def format_chats(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Returns conv_id, ``segments`` (an array of text and loss flag; the texts
    joined are the formatted conversation) and ``valid`` (whether the turn
    order is accepted; invalid conversations are formatted all the same).
    Turns are ordered by number, then role and text; repeated rows are turns
    of their own. NULL roles and texts count as empty, and rows with a NULL
    conv_id form one conversation. A conversation must fit in one row.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(turn: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.turn_start), _escape_role(turn["role"]), F.lit("\n")), F.lit(False)),
            segment(escape_text(turn["text"]), turn["role"].isin(*template.trained_roles)),
            segment(F.lit(template.turn_end), F.lit(False)))

    last = _turn_order(F.transform("turns", lambda t: t["role"]), template)
    return chats.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"),
                        F.coalesce(last.isin(*template.final_states), F.lit(False)).alias("valid"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape_text(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns (role, text) of a formatted conversation, read from its text alone."""
    pieces = F.filter(F.split(formatted, re.escape(template.turn_start)), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        start = F.length(role) + 2
        body = F.substring(piece, start, F.length(piece) - start + 1 - len(template.turn_end))
        return F.struct(_unescape_role(role).alias("role"), unescape_text(body).alias("text"))

    return F.transform(pieces, turn)


def chat_digests(chats: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the formatted text."""
    read = chats.withColumn("formatted", formatted_text(F.col("segments")))
    read = read.withColumns({"turns": read_turns(F.col("formatted"), template),
                             "trained": trained_text(F.col("segments"))})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
