"""Chat formatting of logged conversations.

Chat services log the whole conversation anew at every turn, so most logged
conversations are prefixes of longer ones.  Rolling hashes of turn prefixes
find them; anti-joins keep the maximal conversations, which are then rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def prefix_hashes(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                  role: str = "role", text: str = "text") -> DataFrame:
    """Number the turns of each conversation and hash the prefix that ends at each.

    A prefix hash is the exclusive or of its turns' hashes, each taken with
    its position, so it rolls forward in one window and depends on the order.
    Rows without a conversation id belong to no conversation and are left out;
    repeated rows count once; turns that share a number are ordered by role
    and text; null roles and texts are empty.
    """
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.withColumn("position", F.row_number().over(ordered))
    running = Window.partitionBy("conv_id").orderBy("position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return numbered.select(
        "*",
        F.expr("bit_xor(xxhash64(position, role, text))").over(running).alias("hash_a"),
        F.expr("bit_xor(xxhash64(text, role, position, 'second'))").over(running).alias("hash_b"))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """Conversations that are no prefix of a longer one, each distinct text once.

    Takes the rows of ``prefix_hashes``.  Of equal conversations the smallest
    id stays; ``n_copies`` counts them.
    """
    prefix = ["position", "hash_a", "hash_b"]
    whole = hashed.groupBy("conv_id").agg(
        F.max(F.struct(*prefix)).alias("end")).select("conv_id", "end.*")
    distinct = whole.groupBy(*prefix).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    ends = whole.select("conv_id", F.col("position").alias("n_turns"))
    inner = (hashed.join(ends, "conv_id").where(F.col("position") < F.col("n_turns"))
             .select(*prefix).distinct())
    return distinct.join(inner, prefix, "left_anti").select(
        "conv_id", F.col("position").alias("n_turns"), "n_copies")


def render_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text",
                 turn_start: str = TURN_START, turn_end: str = TURN_END) -> DataFrame:
    """One training text for every maximal conversation.

    Returns conv_id, n_turns, n_copies and ``chat``.  Turn markers inside the
    logged texts are broken up by a blank, so that no text can open or close
    a turn.  An empty table gives an empty result.
    """
    hashed = prefix_hashes(turns, conversation, turn, role, text)
    kept = maximal_conversations(hashed)

    def plain(column):
        for marker in (turn_start, turn_end):
            column = F.replace(column, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return column

    line = F.concat(F.lit(turn_start), plain(F.col("role")), F.lit("\n"), plain(F.col("text")),
                    F.lit(f"{turn_end}\n"))
    rendered = (hashed.select("conv_id", "position", line.alias("line"))
                .join(kept.select("conv_id"), "conv_id", "left_semi")
                .groupBy("conv_id")
                .agg(F.sort_array(F.collect_list(F.struct("position", "line"))).alias("lines")))
    return kept.join(rendered, "conv_id").select(
        "conv_id", "n_turns", "n_copies", F.array_join(F.col("lines.line"), "").alias("chat"))
