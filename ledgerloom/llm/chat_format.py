"""Rebuild conversations from an event log and render them for training, in DataFrame expressions.

The log has one row per event: ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role``
and ``text``. Events of a message are folded in the order of ``seq``:

* ``delta`` appends its text, as streamed answers do;
* ``edit`` replaces the text so far;
* ``regenerate`` drops it, and the deltas that follow write it anew.

Messages are folded before conversations are gathered, so a long conversation is spread over
tasks until its final texts are known. A conversation becomes one row, as trainers need it.

Each turn reads ``<turn ROLE>``, a line break, the text, ``</turn>`` and a line break. Where a text
or role holds the start of such a marker, a backslash is put after its ``<``, and taken out again
on reading. Other text stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\|/?turn)", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _role_line(role: Column) -> Column:
    """A role on one line: each backslash becomes ``\\s`` and each line feed ``\\n``."""
    one_line = F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit("<turn "), escape(one_line), F.lit(">\n"))


def _role_of(line: Column) -> Column:
    inner = unescape(F.substring(line, F.lit(7), F.length(line) - 7))
    return F.replace(F.replace(inner, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def fold_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``message_id``, ``role`` and final ``text`` of every message.

    A null text counts as empty, an unknown or null kind as ``delta``. The role is that of the
    message's last event that has one, else empty. Events with the same ``seq`` are taken in the
    order of their kind and text.
    """
    kind = F.coalesce("kind", F.lit("delta"))
    anew = kind.isin("edit", "regenerate")
    part = F.when(kind == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))
    messages = events.groupBy("conv_id", "turn", "message_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", kind.alias("kind"), part.alias("text")))).alias("parts"),
        F.max(F.when(anew, F.struct("seq", kind.alias("kind"), part.alias("text")))).alias("start"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"),
    )
    valid = F.filter("parts", lambda x: F.col("start").isNull() | (x >= F.col("start")))
    text = F.array_join(F.transform(valid, lambda x: x["text"]), "")
    return messages.select("conv_id", "turn", "message_id", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def render_conversations(events: DataFrame) -> DataFrame:
    """``conv_id`` and ``segments``: the formatted text in order, each part with its loss mask.

    Only the texts of assistant turns are under the mask (``loss`` is true), not their markers.
    Turns are ordered by ``turn``, a null first, then by ``message_id``. Conversations with a null
    conv_id form one. An empty log gives no rows.
    """
    turns = fold_messages(events).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "message_id", "role", "text"))).alias("turns")
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = lambda x: F.array(
        segment(_role_line(x["role"]), F.lit(False)),
        segment(escape(x["text"]), x["role"] == TRAINED_ROLE),
        segment(F.lit(END), F.lit(False)),
    )
    return turns.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda x: x["text"]), "")


def parse_turns(text: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(text, END), lambda x: x != "")
    first = lambda x: F.substring_index(x, "\n", 1)
    rest = lambda x: F.substring(x, F.length(first(x)) + 2, F.length(x))
    return F.transform(pieces, lambda x: F.struct(_role_of(first(x)).alias("role"), unescape(rest(x)).alias("text")))


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Counts and checksums of turns and trained text, read back from the rendered output."""
    read = rendered.select("conv_id", "segments", formatted(F.col("segments")).alias("formatted"))
    parsed = read.withColumns({
        "turns": parse_turns(F.col("formatted")),
        "trained": F.array_join(
            F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: unescape(x["text"])), ""
        ),
    })
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
