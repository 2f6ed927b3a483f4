"""Training examples from conversations: every assistant turn with all turns before it.

Each example marks turns as ``<|role|>``, newline, text, ``<|end|>``, newline.  Texts cannot
imitate a marker: a backslash is written as ``\\b`` and ``<|`` as ``<\\p``, which reading
back undoes.  Everything here is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

END = "<|end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("<\\p"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\p"), F.lit("<|")), F.lit("\\b"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))


def chat_examples(turns: DataFrame) -> DataFrame:
    """Format conversations for training on replies.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.  Returns one row
    per assistant turn: conv_id, example (the turn's position), prompt (all turns before it
    and the reply's marker), reply (the only text to train on) and suffix (the closing
    marker).  Turns after the last reply form one more example without a reply, so every turn
    appears.  Null roles and texts count as empty.  Turns with equal numbers are ordered by
    role and text, and repeated rows stay repeated.  Rows without conv_id form one
    conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    marked = whole.select("conv_id", F.transform("turns", lambda t: F.struct(
        t.role.alias("role"), F.concat(F.lit("<|"), _escape_role(t.role), F.lit("|>\n")).alias("marker"),
        escape(t.text).alias("text"))).alias("turns"))
    ends = F.expr("filter(sequence(1, size(turns)), "
                  "i -> turns[i - 1].role = 'assistant' or i = size(turns))")
    return (marked.select("conv_id", "turns", F.explode(ends).alias("example"))
            .withColumn("last", F.expr("turns[example - 1]"))
            .withColumn("before", F.concat(F.array_join(F.transform(
                F.expr("slice(turns, 1, example - 1)"),
                lambda t: F.concat(t.marker, t.text, F.lit(END))), ""), F.col("last.marker")))
            .withColumn("replies", F.col("last.role") == "assistant")
            .select("conv_id", "example",
                    F.expr("if(replies, before, before || last.text)").alias("prompt"),
                    F.expr("if(replies, last.text, null)").alias("reply"),
                    F.lit(END).alias("suffix")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read formatted examples back: what each conversation says and what is trained on.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline of each turn),
    loss_chars and loss_sha256 (over the replies in order) and formatted_chars.
    """
    full = F.concat("prompt", F.coalesce("reply", F.lit("")), "suffix")
    replies = F.array_join(F.transform(
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))),
        lambda r: unescape(r.reply)), "")
    read = (examples.withColumn("full", full).groupBy("conv_id")
            .agg(F.max_by("full", "example").alias("full"), replies.alias("loss"),
                 F.sum(F.length("full")).cast("long").alias("formatted_chars")))
    turn = F.transform(
        F.filter(F.split("full", r"<\|end\|>\n"), lambda x: x != ""),
        lambda x: F.concat(
            _unescape_role(F.substring_index(F.substring(x, 3, 2147483647), "|>\n", 1)), F.lit("\n"),
            unescape(F.regexp_replace(x, r"^<\|[^|]*\|>\n", "")),
            F.lit("\n")))
    return read.withColumn("turns", turn).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
