"""Training text from pairs of a chosen and a rejected conversation.

The turns that both begin with are rendered once, as the prompt. What follows
in each is its completion. Only the assistant's turns in completions are
trained on; everything else is masked.

The result has one row per rendered turn, so a conversation of any length is
spread over tasks. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHOSEN, REJECTED = 1, 2

TURN_START, TURN_END = "<|{}|>\n", "<|end|>\n"


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                       role_column: str = "role", text_column: str = "text") -> DataFrame:
    """``(id, part, turn, role, rendered, trained)`` for every turn to render.

    ``part`` is ``prompt``, ``chosen`` or ``rejected``; a part's text is its
    ``rendered`` values in the order of ``turn`` (and of ``role`` and text, if
    one turn has several). A repeated row counts once. Null texts are empty, a
    null role is ``user``, and turns without a number come first. If one of the
    two conversations ends where the other goes on, it has no completion.
    """
    def side(turns: DataFrame, which: int) -> DataFrame:
        return turns.select(F.col(id_column).alias("id"), F.coalesce(turn_column, F.lit(-1)).alias("turn"),
                            F.coalesce(role_column, F.lit("user")).alias("role"),
                            F.coalesce(text_column, F.lit("")).alias("text"), F.lit(which).alias("side"))

    turns = (side(chosen, CHOSEN).unionByName(side(rejected, REJECTED))
             .groupBy("id", "turn", "role", "text").agg(F.bit_or("side").alias("sides")))
    parting = turns.groupBy(F.col("id").alias("parted")).agg(
        F.min(F.when(F.col("sides") != CHOSEN | REJECTED, F.col("turn"))).alias("parting"))
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    in_completions = F.filter(F.array(
        F.when(F.col("sides").bitwiseAND(CHOSEN) > 0, F.lit("chosen")),
        F.when(F.col("sides").bitwiseAND(REJECTED) > 0, F.lit("rejected"))), lambda part: part.isNotNull())
    before, after = TURN_START.split("{}")
    return (turns.join(parting, F.col("id").eqNullSafe(F.col("parted")))
            .select(F.col("id").alias(id_column),
                    F.explode(F.when(shared, F.array(F.lit("prompt"))).otherwise(in_completions)).alias("part"),
                    F.col("turn").alias(turn_column), F.col("role").alias(role_column),
                    F.concat(F.lit(before), "role", F.lit(after), "text", F.lit("\n" + TURN_END)).alias("rendered"))
            .withColumn("trained", (F.col("part") != "prompt") & (F.col(role_column) == "assistant")))
