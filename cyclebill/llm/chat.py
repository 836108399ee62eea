"""Format conversations as training text with a loss mask."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What marks a turn, which turns are learned, and which role may follow which.

    All marks start with ``<|``.  Inside texts a backslash is doubled and ``<|``
    becomes ``<\\|``, so no text can hold a mark and the original can be read back.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id,
    valid and segments, an array of (text, loss).

    The segments joined are the formatted conversation; ``loss`` marks those
    to learn.  ``valid`` tells whether the roles follow the template's order,
    found by a state machine whose state is the last role.  Invalid
    conversations are formatted too.  A null role or text counts as empty;
    turns with equal numbers are ordered by role and text.
    """
    steps = F.create_map(*(F.lit(x) for state, roles in template.follows.items()
                           for role in roles for x in (f"{state}>{role}", role)))
    empty = F.lit("")
    conversations = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))
    state = F.aggregate("turns", F.lit("start"), lambda s, t: F.coalesce(F.try_element_at(steps, F.concat(s, F.lit(">"), t.role)), empty))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn), escaped(t.role), F.lit(template.text)), F.lit(False)),
        segment(escaped(t.text), t.role.isin(*template.learned)),
        segment(F.lit(template.end), F.lit(False)))))
    return conversations.select("conv_id", state.isin(*template.final).alias("valid"), segments.alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.col(segments)["text"], "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, read back as an array of (role, text)."""
    quoted = {m: rf"\Q{m}\E" for m in (template.turn, template.text, template.end)}
    parts = F.split(formatted, quoted[template.turn])
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: F.struct(
        unescaped(F.split(p, quoted[template.text])[0]).alias("role"),
        unescaped(F.split(F.split(p, quoted[template.text])[1], quoted[template.end])[0]).alias("text")))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of what the formatted conversations hold, read back from them:
    conv_id, n_turns, turns_sha256 (role and text of every turn, a line break
    after each), loss_chars and loss_sha256 (the learned text), formatted_chars
    and valid."""
    learned = F.array_join(F.filter("segments", lambda s: s.loss)["text"], "")
    chats = (format_conversations(turns, template)
             .select("conv_id", "valid", formatted_text().alias("formatted"), unescaped(learned).alias("learned"))
             .withColumn("turns", read_turns(F.col("formatted"), template)))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
