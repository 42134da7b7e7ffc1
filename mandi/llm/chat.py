r"""Chat formatting: one training example for each assistant reply.

Every assistant turn becomes an example of its own, with all turns before it
as context and only that reply trainable. Turns after the last reply (or all
turns, if nobody replied) form one more example without a trainable part, so
that nothing of a conversation is lost.

Template, for each turn:  ``<turn>ROLE`` newline ``TEXT</turn>`` newline.
In roles and texts ``\`` is written as ``\b`` and ``<`` as ``\l``, and a line
end in a role as ``\n``. So a control string of the template never appears
inside them, and reading undoes the marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"


def escape(text: Column) -> Column:
    """Write backslashes and opening angle brackets as marks."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    """Undo ``escape``. Backslashes only stand in marks, so plain replacement will do."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def format_examples(turns: DataFrame) -> DataFrame:
    """Turn rows (``conv_id``, ``turn``, ``role``, ``text``) into examples.

    Returns ``conv_id``, ``example`` (0, 1, ...), ``text`` (the formatted
    turns), and ``loss_start`` and ``loss_end``, the code points between which
    the text is trainable (both NULL in an example without a reply). Missing
    roles and texts count as empty. Turns are ordered by number, then role and
    text, so repeated rows and numbers stay and have a fixed order; a missing
    number comes first. A conversation is held in one row, as its longest
    example is. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(OPEN), F.replace(escape(role), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("body"), head.alias("head")).alias("t"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["role"] == "assistant")
    open_end = F.coalesce(F.element_at("turns", -1)["role"] != "assistant", F.lit(True))
    talks = talks.withColumn("last", F.concat(replies, F.when(open_end, F.array(F.size("turns"))).otherwise(F.array())))
    examples = talks.select("conv_id", "turns", F.posexplode("last").alias("example", "n"))
    said = F.element_at("turns", F.col("n"))
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("n") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "")
    examples = examples.select("conv_id", "example", said.alias("said"), F.concat(context, said["head"]).alias("before"))
    start = F.when(F.col("said.role") == "assistant", F.char_length("before"))
    return examples.select(
        "conv_id", "example", F.concat("before", "said.body", F.lit(CLOSE)).alias("text"),
        start.alias("loss_start"), (start + F.char_length("said.body")).alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        role = F.replace(F.substring(part, F.lit(len(OPEN) + 1), line - len(OPEN) - 1), F.lit("\\n"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substring(part, line + 1, F.char_length(part))).alias("text"))

    # The text ends with a closing mark, so the last part is empty.
    parts = F.split(text, CLOSE)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read formatted examples back and sum up each conversation.

    Per ``conv_id``: number of turns, SHA-256 over role, line end, text, line
    end of every turn, characters and SHA-256 of all trainable text, and the
    characters of all its examples.
    """
    reply = unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    # The last example of a conversation holds all of its turns.
    found = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", F.coalesce(reply, F.lit("")).alias("reply")))), lambda x: x["reply"]), "").alias("loss"),
        F.sum(F.char_length("text")).alias("formatted_chars"))
    turns = found.select("*", read_turns(F.col("whole")).alias("turns"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
