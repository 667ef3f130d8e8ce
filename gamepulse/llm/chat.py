"""Conversations as training texts of bounded length.

Running sums of the turns' tokens cut a conversation into windows at the borders of turns. Each later
window repeats the system turn and a little history before its new turns, so that it can be read on its
own; repeated turns are never targets, and every assistant text is the target of exactly one window.

Everything is a column expression. A conversation's turns are moved once, and what is held together at a
time is one window, however long the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Tokens that the marks and the role of a turn take.
MARKS = 4


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``, with which all marks begin; ``unescaped`` restores it exactly.

    Every ``<`` that only exclamation marks part from a ``|`` gets one more of them.
    """
    return F.regexp_replace(text, r"<(!*)\|", "<$1!|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(!*)!\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    """About four bytes of text a token, which suits a tokenizer of any kind."""
    return F.ceil(F.octet_length(text) / 4)


def _with_spans(turns: Column) -> Column:
    """The text of the turns and where those under the loss mask stand in it."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(so_far: Column, turn: Column) -> Column:
        start, end = so_far.at + turn.head, so_far.at + turn.chars - len(END)
        span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
        spans = F.when(turn.target, F.concat(so_far.spans, F.array(span))).otherwise(so_far.spans)
        return F.struct((so_far.at + turn.chars).cast("int").alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add).spans


def windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: Column | None = None) -> DataFrame:
    """Rows of ``conv_id``, ``window`` (from 1), ``text``, ``repeated`` and ``targets``.

    ``conversations`` has a row per turn with ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not used. ``tokens`` counts a turn's tokens, by default from its length. A window's text has its
    turns as ``<|im_start|>role<|im_sep|>text<|im_end|>``, with such marks inside roles and texts
    escaped. The first ``repeated`` turns stand in an earlier window too: the system turn, if the
    conversation begins with one, and up to ``history`` tokens of the turns just before. ``targets`` are
    the code points, from 0, of the assistant texts that are new here; empty ones too.

    A window has at most ``budget`` tokens, unless a single turn is too long for that: turns are never
    cut or dropped. Turns are ordered by number, those without one last; equal numbers by role and text.
    Repeated rows are turns of their own. Null roles and texts count as empty. Null ids are one conversation.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                                ((estimated_tokens(text) if tokens is None else tokens) + MARKS).cast("long").alias("tokens"))
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    whole = Window.partitionBy("conv_id").orderBy(*order)
    so_far = whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", F.row_number().over(whole).alias("at"), F.sum("tokens").over(so_far).alias("upto"),
                       F.first(F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)).over(so_far).alias("system"))
    # half of the room is a stride: a window takes the turns that end in it, of which the first may begin before
    stride = F.greatest(F.lit(1), F.floor((budget - history - F.col("system")) / 2))
    is_system = (F.col("at") == 1) & (F.col("role") == "system")
    rows = rows.withColumn("is_system", is_system).withColumn("stride", stride).withColumn(
        "key", F.struct(F.floor((F.col("upto") - F.col("system") - 1) / F.col("stride")), F.col("tokens") <= F.col("stride")))
    first_after_system = (F.col("at") == 2) & (F.col("system") > 0)
    begins = F.when(F.col("at") == 1, 1).when(first_after_system, 0).when(F.col("key") != F.lag("key").over(whole), 1).otherwise(0)
    rows = rows.withColumn("begins", begins).withColumn("window", F.sum("begins").over(so_far))
    to_end = Window.partitionBy("conv_id", "window").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("recent", ~F.col("is_system") & (F.sum("tokens").over(to_end) <= history))

    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(MIDDLE))
    said = F.concat(head, escaped(F.col("text")), F.lit(END))
    last = F.when(F.col("recent"), F.lit(1)).otherwise(F.lit(0))
    placed = rows.select("conv_id", "is_system", "at", "role", "window", F.length(head).alias("head"), said.alias("said"),
                         F.explode(F.sequence(F.lit(0), last)).alias("later"))
    new = F.col("later") == 0
    turn = F.struct("at", "head", F.length("said").alias("chars"), "said", (new & (F.col("role") == "assistant")).alias("target"))
    placed = placed.select("conv_id", "is_system", (F.col("window") + F.col("later")).alias("window"), new.alias("new"), turn.alias("turn"))
    grouped = placed.groupBy("conv_id", "window").agg(
        F.count_if("new").alias("new"), F.sort_array(F.collect_list("turn")).alias("turns"),
        F.first(F.when(F.col("is_system"), F.array("turn")), ignorenulls=True).alias("opening"))
    opening = F.first("opening").over(Window.partitionBy("conv_id").orderBy("window").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    opening = F.when(F.col("window") > 1, opening)
    turns = F.concat(F.coalesce(opening, F.slice("turns", 1, 0)), "turns")
    out = grouped.select("conv_id", "window", "new", turns.alias("turns")).where("new > 0")
    return out.select("conv_id", F.col("window").cast("int"), F.array_join(F.transform("turns", lambda t: t.said), "").alias("text"),
                      (F.size("turns") - F.col("new")).cast("int").alias("repeated"), _with_spans(F.col("turns")).alias("targets"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns of each window as ``turns`` and the texts under the loss mask as ``learned``, all unescaped.

    ``turns`` are structs of ``role`` and ``text`` and leave out those repeated from an earlier window.
    """
    said = F.split("text", START.replace("|", r"\|"))
    said = F.slice(said, F.col("repeated") + 2, F.size(said))
    turns = F.transform(said, lambda turn: F.struct(
        unescaped(F.substring_index(turn, MIDDLE, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(turn, END, 1), MIDDLE, -1)).alias("text")))
    learned = F.transform("targets", lambda span: unescaped(F.substring(F.col("text"), span.start + 1, span.end - span.start)))
    return formatted.select("*", turns.alias("turns"), learned.alias("learned"))


def digests(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their texts.

    The number and a hash of all turns, code points and a hash of all that is learned, and code points of all windows.
    """
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    parts = read_turns(formatted).select(
        "conv_id", F.size("turns").alias("n"), F.length("text").alias("chars"),
        F.struct("window", lines.alias("lines"), F.array_join("learned", "").alias("learned")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                         F.sort_array(F.collect_list("part")).alias("parts"))
    joined = lambda name: F.array_join(F.transform("parts", lambda part: part[name]), "")
    return whole.select("conv_id", "n_turns", F.sha2(joined("lines"), 256).alias("turns_sha256"),
                        F.length(joined("learned")).cast("long").alias("loss_chars"),
                        F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars")
