"""Preference pairs rendered for training: one shared prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The ChatML form of a turn.
TURN_OPEN, TURN_MIDDLE, TURN_CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render pairs of conversations, given as turns: columns conv_id, turn, role and text.

    The longest run of first turns that both conversations share is the prompt
    and is rendered once; what follows in either is its completion. One row per
    turn is returned, so a conversation of any length is never held in one
    place; in order of ``turn`` the rows of a part join into its text:

    conv_id; part (``prompt``, ``chosen`` or ``rejected``); turn; role; text (the
    turn in ChatML); train_from and train_to: the characters of ``text`` that
    count towards the loss, which are a completion's assistant turns with their
    closing mark, else null.

    Turns are equal if their roles and texts are. Null role or text counts as
    an empty one; a null turn stands before all others. Rows with the same turn
    number are one step: it is shared if both sides have the same rows there,
    repeats included. Equal conversations are all prompt. A conversation with
    no partner has an empty prompt and one completion.
    """
    def side(turns: DataFrame, part: str) -> DataFrame:
        return turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-2**63).cast("long")).alias("turn"),
                            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                            F.lit(part).alias("part"))

    turns = side(chosen, "chosen").unionByName(side(rejected, "rejected"))
    # A step's rows on each side, as two order-free sums of hashes; equal steps cancel out.
    sign = F.when(F.col("part") == "chosen", 1).otherwise(-1)
    sums = [F.sum(sign * F.xxhash64(*key).cast("decimal(20,0)")).alias(name)
            for name, key in (("first", ("role", "text")), ("second", ("text", "role")))]
    differing = (turns.groupBy("conv_id", "turn").agg(F.sum(sign).alias("rows"), *sums)
                 .where("rows <> 0 or first <> 0 or second <> 0")
                 .groupBy(F.col("conv_id").alias("id")).agg(F.min("turn").alias("parts_at")))
    placed = turns.join(differing, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    shared = F.col("parts_at").isNull() | (F.col("turn") < F.col("parts_at"))
    opening = F.concat(F.lit(TURN_OPEN), "role", F.lit(TURN_MIDDLE))
    rendered = F.concat(opening, "text", F.lit(TURN_CLOSE))
    trained = ~shared & (F.col("role") == "assistant")
    return placed.where(~shared | (F.col("part") == "chosen")).select(
        "conv_id", F.when(shared, "prompt").otherwise(F.col("part")).alias("part"), "turn", "role",
        rendered.alias("text"), F.when(trained, F.length(opening)).alias("train_from"),
        F.when(trained, F.length(rendered)).alias("train_to"))
