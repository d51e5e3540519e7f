"""Chat transcripts for training, rebuilt from an event log.

A chat service logs what happens, not the final messages: replies arrive as streamed pieces, people edit what they
wrote, and replies are generated again.  The log is folded into the final messages, first within each message, so that one very
long conversation is not sorted as a whole until its events are reduced; then each conversation is rendered by a template:

    <turn ROLE>
    TEXT</turn>

A text that itself holds ``<turn`` or ``</turn`` gets a backslash after the ``<`` (and one more if backslashes stand there
already), so no text can open or close a turn, and taking one away gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNT_ROLE = "assistant"
# Kinds of events: DELTA adds its text to the message; the others discard what the message held and start with their own text.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
_END = "</turn>\n"


def escaped(text: Column) -> Column:
    """``text`` without anything that the template could mean."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) after all ``events`` (conv_id, message, seq, kind, role, text, ...).

    ``message`` names a message and orders it in its conversation; ``seq`` orders the events.  Both may be of any type that
    sorts.  The text is that of the last edit or regeneration, if any, and of all pieces after it; the role is the last one given.  An event
    that was logged twice counts once.  Null texts add nothing, a null kind is a piece, a null role becomes an empty one.  Other columns are ignored.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit(DELTA)).alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    log = F.array_sort(F.collect_set(event))
    start = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin(EDIT, REGENERATE), i + 1).otherwise(1)))
    roles = F.filter("log.role", lambda role: role.isNotNull())
    return (events.groupBy("conv_id", "message").agg(log.alias("log"))
            .select("conv_id", "message", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
                    F.array_join(F.slice("log.text", start, F.size("log")), "").alias("text")))


def rendered(messages: DataFrame) -> DataFrame:
    """(conv_id, segments) of ``messages`` (conv_id, message, role, text, ...), one row per conversation.

    ``segments`` are (text, loss) pieces in order.  Together they are the formatted transcript; those with ``loss`` hold the
    assistant's texts and nothing else, so a model learns to write replies but no markers.  Messages that are equal in every column are all kept.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))

    def segment(of: Column, loss: bool) -> Column:
        return F.struct(of.alias("text"), F.lit(loss).alias("loss"))

    opening = F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))
    pieces = F.when(role == LEARNT_ROLE, F.array(segment(opening, False), segment(escaped(text), True), segment(F.lit(_END), False))) \
        .otherwise(F.array(segment(F.concat(opening, escaped(text), F.lit(_END)), False)))
    turns = F.array_sort(F.collect_list(F.struct("message", pieces.alias("pieces"))))
    return messages.groupBy("conv_id").agg(F.flatten(turns["pieces"]).alias("segments"))


def transcript(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(segments["text"], "")


def learnt_text(segments: Column) -> Column:
    """All text under the loss, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parsed_turns(formatted: Column) -> Column:
    """The (role, text) of each turn, read from a formatted transcript alone."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ">\n", 1)
        return F.struct(F.url_decode(F.substring(role, F.lit(7), F.length(role))).alias("role"),
                        unescaped(F.substring(piece, F.length(role) + 3, F.length(piece))).alias("text"))

    pieces = F.split(formatted, _END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from rendered ``conversations`` (conv_id, segments), in a form that is easy to compare.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): the turns are hashed as role, line end, text,
    line end each; characters are code points.
    """
    read = conversations.select("conv_id", transcript(F.col("segments")).alias("formatted"), learnt_text(F.col("segments")).alias("learnt"))
    read = read.withColumn("turns", parsed_turns(F.col("formatted")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
