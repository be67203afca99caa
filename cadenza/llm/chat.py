"""Chat training texts from event logs.

A conversation is stored as events: pieces of streamed messages, edits and regenerations.
Sorting them and folding each message's events gives the final conversation, which is
rendered with turn markers and a mask of the text to learn from. All of it is DataFrame
operations on one partitioning by conversation; a conversation's events are sorted and
summed up in a stream, and only its finished text is held as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Actions of events: add text to a message, replace its text, or write it anew, which also
#: drops the messages after it.
APPEND, EDIT, REGENERATE = "append", "edit", "regenerate"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (``conversation``, ``message``, ``role``, ``text``) of an event log.

    ``events`` has ``conversation``, ``seq`` (order of events), ``message`` (its place in the
    conversation), ``action``, ``role`` and ``text``. A null action appends; a null text is
    empty; the role is that of the message's first remaining event that has one, else empty.
    Events with equal ``seq`` count in the order of their texts.
    """
    later = Window.partitionBy("conversation").orderBy(F.desc("seq"))
    whole = Window.partitionBy("conversation", "message")
    action = F.coalesce("action", F.lit(APPEND))
    rows = events.select("conversation", "seq", "message", action.alias("action"), "role", F.coalesce("text", F.lit("")).alias("text"))
    # The lowest message written anew after an event: it and all above it lose what they had.
    redone = F.min(F.when(F.col("action") == REGENERATE, F.col("message"))).over(later.rangeBetween(Window.unboundedPreceding, -1))
    edited = F.max(F.when(F.col("action") == EDIT, F.col("seq"))).over(whole)
    left = (rows.withColumn("redone", redone).where("redone is null or message is null or redone > message")
            .withColumn("edited", edited).where("edited is null or seq >= edited"))
    pieces = F.sort_array(F.collect_list(F.struct("seq", "text", "role")))
    folded = left.groupBy("conversation", "message").agg(pieces.alias("pieces"))
    roles = F.filter("pieces.role", lambda r: r.isNotNull())
    return folded.select("conversation", "message", F.coalesce(F.get(roles, F.lit(0)), F.lit("")).alias("role"),
                         F.array_join("pieces.text", "").alias("text"))


def escape(text: Column) -> Column:
    """``text`` without any ``<|``, so that no marker can occur in it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<|"), F.lit("<\\p"))


def unescape(text: Column) -> Column:
    """The inverse of ``escape`` and of the line ends escaped in roles."""
    for short, long in (("\\p", "|"), ("\\n", "\n"), ("\\s", "\\")):
        text = F.replace(text, F.lit(short), F.lit(long))
    return text


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One text per conversation: ``conversation``, ``formatted`` and ``loss_spans``, the start
    (from 0) and length in characters of each text by the role ``learn_from``.

    Every turn is a start marker, the role, a line end, the text, and an end marker with a line
    end. Markers inside texts and roles are escaped; ``read_turns`` gives them back.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    turns = messages.select("conversation", "message", "role", head.alias("head"), escape(F.col("text")).alias("body")).withColumn(
        "turn", F.concat("head", "body", F.lit(END + "\n")))
    before = Window.partitionBy("conversation").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    placed = turns.select("conversation", "message", "role", "turn", start.alias("start"), F.length("body").cast("long").alias("length"))
    whole = F.sort_array(F.collect_list(F.struct("message", "start", "length", "role", "turn")))
    learnt = F.filter("turns", lambda t: t["role"] == learn_from)
    return placed.groupBy("conversation").agg(whole.alias("turns")).select(
        "conversation", F.array_join("turns.turn", "").alias("formatted"),
        F.transform(learnt, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as structs (``role``, ``text``), unescaped."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def read_learnt(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped and joined."""
    piece = lambda span: unescape(F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))
    return F.array_join(F.transform(loss_spans, piece), "")
