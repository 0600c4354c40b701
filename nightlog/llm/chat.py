"""Chat formatting from an event log.

Messages are logged as events: streamed deltas, edits and regenerations. The
events of each message are sorted by sequence number and folded into its final
text; a conversation's messages are then rendered with a template whose control
strings cannot occur inside texts. Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that begin control strings in chat templates, and their escapes.
#: The ampersand comes first, so that escaping can be reversed.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&lbrack;"), ("|", "&vert;"))
TURN_END = "</s>\n"
ROLE_END = "|>\n"


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id``, ``message``, ``role``, ``text`` of a log with
    ``conv_id``, ``message`` (its number in the conversation), ``seq``,
    ``kind``, ``role`` and ``text``.

    ``delta`` appends its text, ``edit`` replaces what there is, ``regenerate``
    discards it; other kinds change nothing. An event delivered twice counts
    once; null texts are empty; the role is that of the last event that names
    one. Events with the same ``seq`` apply in order of kind, role and text.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    resets = F.transform("events", lambda e, i: F.when(e.kind.isin("edit", "regenerate"), i))
    current = F.filter(
        F.slice("events", F.coalesce(F.array_max(resets), F.lit(0)) + 1, F.greatest(F.size("events"), F.lit(1))),
        lambda e: e.kind.isin("edit", "delta"),
    )
    roles = F.filter(F.transform("events", lambda e: e.role), lambda r: r.isNotNull())
    return (
        events.groupBy("conv_id", "message")
        .agg(F.array_sort(F.collect_set(event)).alias("events"))
        .select(
            "conv_id",
            "message",
            F.try_element_at(roles, F.lit(-1)).alias("role"),
            F.array_join(F.transform(current, lambda e: e.text), "").alias("text"),
        )
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of
    (``text``, ``loss``). The texts joined are the formatted conversation; those
    with ``loss`` are what training counts: exactly the texts of ``trained_role``.

    A turn reads ``<|role|>``, a line break, the escaped text, ``</s>`` and a
    line break. Null roles and texts are empty.
    """
    turn = F.struct("message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    parts = F.transform(
        F.array_sort(F.collect_list(turn)),
        lambda t: F.array(
            segment(F.concat(F.lit("<|"), escape(t.role), F.lit(ROLE_END)), F.lit(False)),
            segment(escape(t.text), t.role == trained_role),
            segment(F.lit(TURN_END), F.lit(False)),
        ),
    )
    return messages.groupBy("conv_id").agg(F.flatten(parts).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    turns = F.filter(F.split(text, TURN_END), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(F.substr(t, F.lit(3)), ROLE_END, 1)).alias("role"),
            unescape(F.substr(t, F.instr(t, ROLE_END) + len(ROLE_END))).alias("text"),
        ),
    )


def trained_text(segments: str = "segments") -> Column:
    """All text that training counts, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")
