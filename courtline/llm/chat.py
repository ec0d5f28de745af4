"""Chat formatting that is sure to parse back to the same turns.

A turn reads ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line feed.
Every turn is rendered as it is and parsed again. Where the parser does not give the same
turn back, the text holds control strings, and these are escaped: a backslash goes behind
the first bracket, and the parser takes one away again. Strings that steer common
tokenizers (``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) count as control strings too.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TAIL = r"((?:\|im_start\||\|im_end\||/?s)>|/?INST\])"
_STEERS = r"<s>|</s>|\[/?INST\]"


def escape(text: Column) -> Column:
    """Put one more backslash behind the bracket of every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take one backslash away from every escaped control string."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAIL, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    """One turn in the template; the two parts must not hold control strings."""
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of formatted text, in order."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - F.lit(len(END) + 2))
        return F.struct(_plain_role(unescape(role)).alias("role"), unescape(body).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def _line_role(role: Column) -> Column:
    """A role without line feeds, which would end it."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _plain_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def safe_turn(role: Column, text: Column) -> Column:
    """A rendered turn that parses back to the same role and text, escaped only if it must be."""
    plain = render(_line_role(role), text)
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    same = (parse(plain) == source) & ~text.rlike(_STEERS) & ~role.rlike(_STEERS)
    return F.when(same, plain).otherwise(render(escape(_line_role(role)), escape(text)))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Per conv_id: formatted (the whole conversation) and loss_turns.

    ``loss_turns`` has one flag per turn: whether its text counts for the training loss,
    which holds for the assistant's. Turns are ordered by turn, then role and text. Null
    roles and texts count as empty, rows that repeat are turns each, and rows without a
    conv_id form one conversation. A conversation's text must fit into one row, like any
    string; it is put together once.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    turns = turns.select("conv_id", F.struct("t.*", safe_turn(F.col("t.role"), F.col("t.text")).alias("formatted")).alias("t"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    return ordered.select(
        "conv_id", F.array_join("turns.formatted", "").alias("formatted"),
        F.transform("turns.role", lambda r: r == "assistant").alias("loss_turns"),
    )


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and loss flags.

    conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed of each turn),
    loss_chars and loss_sha256 (all texts under the loss flags, joined), formatted_chars.
    """
    read = formatted.select("conv_id", parse(F.col("formatted")).alias("turns"), "loss_turns", F.length("formatted").alias("chars"))
    everything = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.zip_with("turns", "loss_turns", lambda t, counts: F.when(counts, t["text"]).otherwise("")), "")
    read = read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), everything.alias("all"), loss.alias("loss"), "chars")
    return read.select(
        "conv_id", "n_turns", F.sha2("all", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.col("chars").cast("long").alias("formatted_chars"),
    )
