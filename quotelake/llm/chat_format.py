"""Writes conversations as training text, with the places that a model is trained on.

A conversation becomes one text of marked turns::

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi.<|more|>How are you?<|end|>

Neighbouring turns of one role share a block, their texts set apart by
``<|more|>``. Texts and roles can't forge a mark: where they hold ``<|`` (with
or without backslashes in between), one more backslash is written between the
two characters, and taken out again on reading. All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"

#: The role whose texts a model is trained to write.
TRAINED = "assistant"

_SPANS = "array<struct<start:int,length:int>>"
_STATE = f"struct<role:string,at:int,pieces:array<string>,loss:{_SPANS}>"


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``; ``unescaped`` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _with_turn(state: Column, turn: Column) -> Column:
    """The conversation so far with one more turn: in the last block if the role is the same, else in a new one."""
    opening = F.concat(F.when(F.size(state["pieces"]) > 0, END).otherwise(""), F.lit(TURN), turn["role"], F.lit(TEXT))
    mark = F.when(state["role"] == turn["role"], MORE).otherwise(opening)
    start, length = state["at"] + F.length(mark), F.length(turn["text"])
    loss = F.when(turn["role"] == TRAINED, F.array(F.struct(start, length)).cast(_SPANS)).otherwise(F.array().cast(_SPANS))
    return F.struct(turn["role"], start + length, F.concat(state["pieces"], F.array(mark, turn["text"])),
                    F.concat(state["loss"], loss)).cast(_STATE)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss`` for each conversation of ``turns`` (``conv_id, turn, role, text``; others ignored).

    ``loss`` lists where the assistant's texts stand in ``formatted``, as first
    character (from 0) and length. Turns stand in the order of ``turn``, nulls
    first; equal ones by role, then text, and repeated rows stay repeated. Null
    roles and texts count as empty. Rows without a ``conv_id`` form one
    conversation. A conversation is one value, so it must fit into a task.
    """
    said = [escaped(F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.struct("turn", *said).alias("said"))
    start = F.struct(F.lit(None), F.lit(0), F.array(), F.array()).cast(_STATE)
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select("conv_id", F.aggregate("said", start, _with_turn).alias("chat"))
            .select("conv_id", F.concat(F.array_join("chat.pieces", ""), F.lit(END)).alias("formatted"), "chat.loss"))


def turns_of(formatted: Column) -> Column:
    """The turns that a formatted conversation was made of, as an array of ``role, text``."""
    def block(written: Column) -> Column:
        parts = F.split(written, r"<\|text\|>")
        texts = F.split(F.replace(F.get(parts, F.lit(1)), F.lit(END)), r"<\|more\|>")
        return F.transform(texts, lambda text: F.struct(unescaped(F.get(parts, F.lit(0))).alias("role"),
                                                        unescaped(text).alias("text")))

    blocks = F.split(formatted, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), block))


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text that the loss covers, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def chat_report(turns: DataFrame) -> DataFrame:
    """What a reader gets back from the formatted conversations, one row each.

    ``turns_sha256`` is the digest of role and text of every turn, each followed
    by a line feed; ``loss_sha256`` that of the text to train on.
    """
    read = formatted_chats(turns).select("conv_id", turns_of(F.col("formatted")).alias("turns"),
                                         trained_text(F.col("formatted"), F.col("loss")).alias("trained"),
                                         F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
