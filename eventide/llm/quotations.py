"""Rebuild conversations from messages that quote each other.

Lines that start with ``>`` are quoted, one level per mark. Taking one level off yields the quoted
message as its author sent it, with that author's own quotations inside. Its normalised text is
hashed and joined with the messages sent before. If it was edited or shortened, smaller passages
are tried: its own words with those it answers, its own words alone, then single paragraphs and
lines. Linked messages form a conversation, listed in the order of the replies and without
quotations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.tables import broadcast_if_small
from eventide.operators.scans import prior_max, row_number, running_count, with_blocks
from eventide.session import materialize

_QUOTED_LINE = r"(?<![^\n])>[^\n]*"
_OTHER_LINE = r"(?<![^\n])(?!>)[^\n]+"
_ATTRIBUTION = r"(?<![^\n])On [^\n]{1,200} wrote:[ \r]*(?:\n|\z)"

SHORT_PASSAGE = 40   # characters without spaces; a shorter passage must be unique to name a message
_KNOWN = 9           # rank of passages a message can be quoted by; below it, evidence, best first


def own_text(text: Column) -> Column:
    """The text without quoted lines and without the line that introduces a quotation."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, _QUOTED_LINE + r"(?:\n|\z)", ""), _ATTRIBUTION, ""))


def quoted_text(text: Column) -> Column:
    """The quoted lines with one quote level taken off, and empty lines in place of all others."""
    return F.regexp_replace(F.regexp_replace(text, _OTHER_LINE, ""), r"(?<![^\n])> ?", "")


def _parts(text: Column) -> Column:
    """The paragraphs and the lines of a text."""
    return F.array_union(F.split(text, r"\n\s*\n"), F.split(text, "\n"))


def _hashed(texts: Column, rank: int) -> Column:
    """Hashes of passages whatever their case and spacing (NULL for an empty one), and whether they are short."""
    plain = F.transform(texts, lambda t: F.lower(F.regexp_replace(t, r"\s+", "")))
    return F.transform(plain, lambda p: F.struct(
        F.lit(rank).alias("rank"), F.when(p != "", F.xxhash64(p)).alias("h"), (F.length(p) < SHORT_PASSAGE).alias("short")))


def _passages(messages: DataFrame) -> DataFrame:
    """message_id, sent, rank, h and ``short`` of all passages that messages quote or can be quoted by."""
    own = messages.where("message_id IS NOT NULL").select(
        "message_id", "sent", "text", own_text(F.col("text")).alias("own"), quoted_text(F.col("text")).alias("quoted"))
    inner = own.select("*", own_text(F.col("quoted")).alias("answered"), own_text(quoted_text(F.col("quoted"))).alias("before"))
    together = lambda reply, to: F.when((F.col(reply) != "") & (F.col(to) != ""), F.concat_ws(">", reply, to))
    ranks = {0: F.array("quoted"), 1: F.array(together("answered", "before")), 2: F.array("answered"),
             3: _parts(F.col("answered")), 4: F.array("before"), 5: _parts(F.col("before")),
             _KNOWN: F.array_union(F.array("text", together("own", "answered"), "own"), _parts(F.col("own")))}
    listed = F.concat(*[_hashed(texts, rank) for rank, texts in ranks.items()])
    found = inner.where("text IS NOT NULL").select("message_id", "sent", F.explode(F.array_distinct(listed)).alias("p"))
    return found.select("message_id", "sent", "p.*").where("h IS NOT NULL")


def link_replies(messages: DataFrame) -> DataFrame:
    """message_id, sent and ``parent_id`` (the message it answers, or NULL) of all ``messages``
    that have a message_id."""
    # One pass over the texts; only hashes go on. A message's own passages come after those it
    # quotes, so it never answers itself.
    timeline = materialize(_passages(messages))
    order, known = ["sent", "message_id", "rank"], F.col("rank") == _KNOWN
    # The latest earlier message with the passage, and how many there are. A passage that very many
    # messages share is cut into blocks of time, so no task has to hold it.
    blocks = with_blocks(timeline, F.col("sent"))
    latest = prior_max(blocks, ["h"], order, F.when(known, F.struct("sent", "message_id")), "parent")
    counted = running_count(latest, ["h"], order, known, "earlier")
    best = (counted.where(~known & F.col("parent").isNotNull() & (~F.col("short") | (F.col("earlier") == 1)))
            .groupBy("message_id").agg(F.max(F.struct((-F.col("rank")).alias("evidence"), "parent")).alias("best")))
    sent = messages.where("message_id IS NOT NULL").select("message_id", "sent")
    return materialize(sent.join(best, "message_id", "left").select(
        "message_id", "sent", F.col("best.parent.message_id").alias("parent_id")))


def build_conversations(messages: DataFrame) -> DataFrame:
    """conversation_id (its first message), ``position`` from 1 in reply order, message_id,
    parent_id and ``text`` without quotations, of all ``messages`` (message_id, sent, text).

    ``message_id`` is unique; ``sent`` orders the messages, and ties go by message_id. A message
    that quotes nothing known, or has no text, starts a conversation. If several earlier
    messages have the quoted text, the latest is answered; a short text that several have names
    none of them. A message that quotes several others answers the one it quotes most completely,
    the latest of equals. A message without message_id stands alone, with a NULL conversation_id.
    Other columns are ignored.
    """
    linked = link_replies(messages)
    groups = connected_components(linked.select(F.col("message_id").alias("a"),
                                                F.coalesce("parent_id", "message_id").alias("b")))
    member = materialize(linked.join(groups, linked["message_id"] == groups["node"]).drop("node"))
    first = member.groupBy("root").agg(F.min_by("message_id", F.struct("sent", "message_id")).alias("conversation_id"))
    placed = materialize(member.join(first, "root").drop("root"))
    ordered = row_number(with_blocks(placed, F.col("sent")), ["conversation_id"], ["sent", "message_id"], "position")
    ordered = broadcast_if_small(materialize(ordered.select("conversation_id", "position", "message_id", "parent_id")))
    return messages.select("message_id", own_text(F.col("text")).alias("text")).join(ordered, "message_id", "left").select(
        "conversation_id", F.coalesce("position", F.lit(1)).alias("position"), "message_id", "parent_id", "text")
