"""Chat logs to training texts, one per conversation.

Chat services often log a conversation anew after every turn, so that the log
holds each beginning of it as a conversation of its own. A rolling hash of the
turns so far finds those beginnings: a conversation whose whole hash is the
hash of a longer one's first turns is left out. Everything is built-in
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from logtable.llm.tables import read_table
from logtable.session import materialize


def content_hash() -> Column:
    """Hash of role and text in which a null differs from an empty value."""
    return F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: ``conv_id``, ``n_turns`` and ``n_copies``.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``,
    equal numbers by content; an exact repeat of a turn counts once. Of equal
    conversations the smallest id stays, and ``n_copies`` says how many there
    were. Turns without a conv_id belong to no conversation and are left out.
    """
    lines = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", content_hash().alias("content")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "content")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = lines.withColumn("n_turns", F.row_number().over(order))
    # Two exclusive-or sums of position and content make a 128-bit hash of the turns so far.
    prefixes = materialize(numbered.select(
        "conv_id", "n_turns", *[F.expr(f"bit_xor(xxhash64({seed}, n_turns, content))").over(so_far).alias(f"hash{seed}")
                                for seed in (1, 2)],
        F.lead(F.lit(False), 1, True).over(order).alias("whole")), "prefixes")
    key = ["n_turns", "hash1", "hash2"]
    whole = prefixes.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    begun = prefixes.where("NOT whole").select(*key).distinct()
    return whole.join(begun, key, "left_anti").select("conv_id", "n_turns", "n_copies")


def render(turns: DataFrame) -> DataFrame:
    """One text per ``conv_id``: each turn between start and end marks, after its role.

    A mark inside a turn's text gets a space, so that no turn can end itself. A
    null role is written as ``unknown``, a null text as an empty one.
    """
    def line(turn: Column) -> Column:
        said = F.regexp_replace(F.coalesce(turn["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
        return F.concat(F.lit("<|im_start|>"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("\n"), said,
                        F.lit("<|im_end|>\n"))

    ordered = F.array_sort(F.collect_set(F.struct("turn", content_hash().alias("content"), "role", "text")))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.array_join(F.transform("turns", line), "").alias("text"))


def chat_texts(turns: DataFrame) -> DataFrame:
    """Maximal conversations with their texts: ``conv_id``, ``n_turns``, ``n_copies``, ``text``."""
    longest = materialize(maximal_conversations(turns), "conversations")
    said = turns.select("conv_id", "turn", "role", "text").join(longest.select("conv_id"), "conv_id", "left_semi")
    return longest.join(render(said), "conv_id").select("conv_id", "n_turns", "n_copies", "text")


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training text of every logged conversation that is not the beginning of a longer one."""
    return chat_texts(read_table(spark, data_dir, "conversations"))
