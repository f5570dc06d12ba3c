"""Chat transcripts as training examples: one per assistant reply, with all turns before it.

Everything here is a DataFrame expression. A turn is written as
``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings inside a role or a text, of
this template or of other common ones, get a backslash after their first character, so
that no text can pass for markup; reading back takes exactly that backslash off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import tables

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows "<" or "[" in a control string of this template and of other common ones.
CONTROL = r"(?:\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` with a backslash put into every control string, escaped ones included."""
    return F.regexp_replace(text, rf"([<\[])(\\*{CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*{CONTROL})", "$1$2")


def turn_string(role: Column, text: Column) -> Column:
    """One turn in the template; null counts as empty."""
    empty = F.lit("")
    return F.concat(F.lit(START), escape(F.coalesce(role, empty)), F.lit(SEPARATOR),
                    escape(F.coalesce(text, empty)), F.lit(END))


def read_turns(formatted: Column) -> Column:
    """The array of (role, text) of a formatted string."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>", -1), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring(F.substring_index(part, SEPARATOR, 1), len(START) + 1, 2**31 - 1)).alias("role"),
        unescape(F.split(part, r"<\|im_sep\|>", -1)[1]).alias("text")))


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One training example for every assistant turn, with all turns before it as context.

    Returns ``conversation``, ``example`` (0, 1, ... in order), ``context`` (the formatted
    turns before the reply and its opening markup), ``reply`` (the escaped reply, the only
    trainable text) and ``closing`` (the reply's end mark). Turns after the last reply make
    one more row, an open prompt whose ``reply`` and ``closing`` are null.

    Turns are ordered by number, nulls first, then by role and text; repeated rows stay as
    repeated turns. A null role or text counts as empty; rows with a null conversation form
    one conversation. Other columns are ignored. No row gives no example.
    """
    empty = F.lit("")
    rows = turns.select(F.col(conversation).alias("conversation"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), empty).alias("role"),
        F.coalesce(F.col(text), empty).alias("text")).alias("row"))
    whole = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    whole = whole.select("conversation", "rows", F.transform(
        "rows", lambda r: turn_string(r["role"], r["text"])).alias("strings"))
    replies = F.filter(F.sequence(F.lit(1), F.size("rows")), lambda i: F.get("rows", i - 1)["role"] == trained_role)
    open_end = F.when(F.element_at("rows", -1)["role"] != trained_role, F.array(F.size("rows") + 1))
    targets = whole.select("conversation", "rows", "strings", F.posexplode(
        F.concat(replies, F.coalesce(open_end, F.array().cast("array<int>")))).alias("example", "target"))
    before = F.array_join(F.slice("strings", 1, F.col("target") - 1), "")
    is_reply = F.col("target") <= F.size("rows")
    opening = F.lit(START + trained_role + SEPARATOR)
    return targets.select(
        F.col("conversation").alias(conversation), "example",
        F.when(is_reply, F.concat(before, opening)).otherwise(before).alias("context"),
        F.when(is_reply, escape(F.get("rows", F.col("target") - 1)["text"])).alias("reply"),
        F.when(is_reply, F.lit(END)).alias("closing"))


def transcripts_read_back(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the examples say, per conversation, read from their formatted strings.

    Returns the number of turns, a digest of all roles and texts, the length and digest of
    the trainable text with each reply once, and the length of the whole formatted string.
    """
    string = F.concat("context", F.coalesce("reply", F.lit("")), F.coalesce("closing", F.lit("")))
    per = examples.groupBy(conversation).agg(
        F.max_by(string, "example").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"))
    per = per.select(conversation, "formatted", read_turns(F.col("formatted")).alias("turns"),
                     F.array_join(F.transform("replies", lambda r: unescape(r["reply"])), "").alias("loss"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return per.select(
        conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations expanded to examples and read back, one row per conversation."""
    return transcripts_read_back(reply_examples(tables.read(spark, data_dir, "conversations")))
