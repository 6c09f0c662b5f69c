"""Chat training texts from an event log.

A log holds what happened while people talked to a model: streamed fragments,
edits and regenerated answers. Folding it gives the final messages; a template
with escaped control strings turns them into one text for each conversation,
together with the spans that count for the training loss. Everything is built
from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """A text in which ``<|`` cannot occur: ``<``, any backslashes, ``|`` gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role without line breaks, which end the role in the template."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages (conv_id, message, role, text) of a log.

    ``events`` has conv_id, seq (order within the conversation), message
    (which message the event is about), role, kind and text. A ``delta`` adds a
    fragment, an ``edit`` replaces the text so far, and a ``regenerate`` starts
    the message again from its own text (usually none). Null texts are empty.
    Events that repeat a seq apply in the order of their kind and text. A
    message whose events carry no text is an empty message. The role is that of
    the message's last event.
    """
    order = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    log = events.select("conv_id", "message", "role", "kind", order.alias("at"))
    restart = F.max(F.when(F.col("kind") != "delta", F.col("at"))).over(Window.partitionBy("conv_id", "message"))
    live = log.withColumn("restart", restart).where("restart is null or at >= restart")
    parts = F.transform(F.sort_array(F.collect_list("at")), lambda x: x["text"])
    return live.groupBy("conv_id", "message").agg(F.max_by("role", "at").alias("role"), F.array_join(parts, "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One training text for each conversation: conv_id, formatted, loss_spans.

    ``loss_spans`` lists (start, length) of every assistant text in code points,
    in order. Null roles are empty roles. A conversation is one value, so it
    has to fit into a task's memory.
    """
    head = F.concat(F.lit(TURN_START), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    text = escape(F.coalesce("text", F.lit("")))
    tail = F.lit(TURN_END + "\n")
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = messages.select(
        "conv_id", "message", F.concat(head, text, tail).alias("turn"), F.length(head).alias("head"), F.length(text).alias("length"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("loss"))
    turns = turns.withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("head"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("message", "turn", "start", "length", "loss"))).alias("turns"))
    return turns.select(
        "conv_id", F.array_join(F.transform("turns", lambda x: x["turn"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda x: x["loss"]), lambda x: F.struct(x["start"], x["length"])).alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Messages and loss texts as the training texts hold them: conv_id, messages (role, text), loss_texts."""

    def message(turn: Column) -> Column:
        end = F.instr(turn, "\n")
        body = F.substr(turn, end + 1, F.length(turn) - end - len(TURN_END) - 1)
        return F.struct(_unescape_role(F.substr(turn, F.lit(1), end - 1)).alias("role"), unescape(body).alias("text"))

    turns = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30)
    loss = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.select("conv_id", "formatted", F.transform(turns, message).alias("messages"), loss.alias("loss_texts"))


def digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of what its training text gives back: turns, loss texts and lengths."""
    back = read_back(formatted)
    turns = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return back.select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
