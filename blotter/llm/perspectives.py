"""Chat examples from every speaker's point of view.

A dialogue between several people teaches a model each of their parts: for every
participant the dialogue is rendered once with that speaker as the assistant and the
others as users with their names, and only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unknown"


def _plain(text: Column) -> Column:
    """Text that cannot be mistaken for a turn's markers."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) once for each participant of the conversation.

    One row per ``perspective`` and turn, so that a conversation of any length stays
    spread over tasks: ``header``, ``content`` and ``footer`` one after the other, in the
    order of ``turn``, are the rendered dialogue. ``trained`` says whether the loss covers
    content and footer; headers are never trained on.

    Everyone who speaks is a participant, except the system, whose turns stay system turns.
    A turn without a role is by an unnamed user, and takes no perspective of its own; so a
    conversation with only such turns gives no rows. Null text is empty. Repeated turns are
    all rendered, and rows with a null ``conv_id`` form one conversation.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    speakers = (turns.where(F.col("role").isNotNull() & (F.col("role") != SYSTEM))
                .select(F.col("conv_id").alias("conversation"), F.col("role").alias("perspective")).distinct())
    seen = turns.join(speakers, F.col("conv_id").eqNullSafe(F.col("conversation")))
    own = F.coalesce(F.col("role") == F.col("perspective"), F.lit(False))
    named = F.concat(F.lit("<|user name="), _plain(F.coalesce("role", F.lit(UNNAMED))), F.lit("|>\n"))
    header = (F.when(own, F.lit("<|assistant|>\n")).when(F.col("role") == SYSTEM, F.lit("<|system|>\n")).otherwise(named))
    return seen.select("conv_id", "perspective", "turn", header.alias("header"), _plain(F.col("text")).alias("content"),
                       F.lit("<|end|>\n").alias("footer"), own.alias("trained"))
