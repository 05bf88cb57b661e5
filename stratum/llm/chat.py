"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds what happened to a conversation in order: messages, streamed additions, edits and
regenerations. Folding it gives the messages as they stand at the end. Everything is plain
DataFrame work; only what belongs to one message or one conversation is brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<s>", "</s>"
LEARNED = "assistant"   # the role whose texts are under the loss mask


def escape(text: Column) -> Column:
    """Texts can't hold the turn marks: each gets one more backslash behind its bracket."""
    return F.regexp_replace(text, r"<(\\*/?s>)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?s>)", "<$1")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of each conversation: conv_id, seq, role, text.

    ``events`` has conv_id, seq (order in the conversation), action, target, role and text:
    "message" begins a message known by its seq; "delta" adds text to the message ``target``;
    "edit" replaces its text; "regenerate" does so too and drops the messages that had followed
    it. An event delivered again (same conversation and seq) counts once, the greatest row
    winning. NULL roles and texts count as empty. Events of a target without a message are
    ignored. Other columns are ignored.
    """
    key = F.coalesce("target", "seq")
    once = (events.groupBy("conv_id", "seq")
            .agg(F.max(F.struct(F.coalesce("action", F.lit("message")).alias("action"), "target",
                                F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))).alias("e"))
            .select("conv_id", "seq", "e.*"))
    opening = F.col("action") != "delta"
    messages = (once.groupBy("conv_id", key.alias("key"))
                .agg(F.max(F.when(F.col("action") == "message", F.col("role"))).alias("role"),
                     F.max(F.when(opening, F.col("seq"))).alias("base"),
                     F.sort_array(F.collect_list(F.struct("seq", "text"))).alias("parts"))
                .where("role IS NOT NULL")
                .select("conv_id", F.col("key").alias("seq"), "role",
                        F.array_join(F.transform(F.filter("parts", lambda p: p["seq"] >= F.col("base")),
                                                 lambda p: p["text"]), "").alias("text")))
    again = once.where("action = 'regenerate'").select(F.col("conv_id").alias("conv"), "target", F.col("seq").alias("moment"))
    return messages.join(again, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("seq") > F.col("target"))
                         & (F.col("seq") < F.col("moment")), "left_anti")


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted (its turns as START role newline text END),
    and loss_spans, the (start, length) in characters of the texts to learn from."""
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    turns = messages.select("conv_id", "seq", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == LEARNED, F.struct(start.alias("start"), F.length("body").alias("length")))
    return (turns.withColumn("span", span).groupBy("conv_id")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("seq", "turn"))), lambda t: t["turn"]), "").alias("formatted"),
                 F.sort_array(F.collect_list("span")).alias("loss_spans")))


def format_chats(events: DataFrame) -> DataFrame:
    """Fold an event log (see ``fold_events``) and render every conversation (see ``render``).
    An empty log gives an empty result; rows without a conv_id are one conversation."""
    return render(fold_events(events))


def turns_as_events(turns: DataFrame) -> DataFrame:
    """A finished transcript (conv_id, turn, role, text) as a log. Each row is a message, also
    where turns repeat; rows of one turn follow by role and text, and a NULL turn comes first."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", place.cast("long").alias("seq"), F.lit("message").alias("action"),
                        F.lit(None).cast("long").alias("target"), "role", "text")


def read_chats(chats: DataFrame) -> DataFrame:
    """What the rendered text says: conv_id, turns (role and text of each) and loss_text, all
    text under the loss mask."""
    inner = F.substring("formatted", F.lit(len(START) + 1), F.length("formatted") - len(START + END))
    role = lambda t: F.substring_index(t, "\n", 1)
    turns = F.transform(F.split(inner, END + START, -1), lambda t: F.struct(
        F.url_decode(role(t)).alias("role"),
        unescape(F.substring(t, F.length(role(t)) + 2, F.length(t))).alias("text")))
    learned = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return chats.select("conv_id", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("loss_text"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of rendered conversations, read back from them."""
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(chats).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
