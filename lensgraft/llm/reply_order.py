"""Depth-first ordering of reply trees of any size and depth, using Euler tour ranking (Tarjan and Vishkin, 1985).

Consecutive messages that each reply to the previous one form a *chain*, which is contiguous in reply order. Only the
tree of chains is therefore traversed, and conversations without branches skip the traversal. The Euler tour has an
entry and an exit step for every chain. Each step points to its predecessor, and pointer jumping computes the cumulative
message count in a logarithmic number of joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, min_by

from lensgraft.llm.prefix_sums import with_prefix_sums
from lensgraft.session import materialize


def with_reply_positions(messages_df: DataFrame) -> DataFrame:
    """Add each message's depth-first ``position`` within its conversation.

    Expects the columns ``conversation``, ``number`` (consecutive from 0) and ``parent`` (an earlier number, or null).
    """
    starts_branch = coalesce(col("parent") != col("number") - 1, lit(False))
    branching_df = materialize(
        messages_df.filter(starts_branch).select("conversation").distinct()
    )
    if branching_df.isEmpty():
        return messages_df.withColumn("position", col("number"))

    trees_df = messages_df.join(branching_df, "conversation").select(
        "conversation", "number", "parent"
    )
    new_chain_flag = starts_branch.cast("long")
    prefix_sums_df = with_prefix_sums(
        trees_df, ["conversation"], ["number"], {"chain": new_chain_flag}
    )
    chain_members_df = materialize(
        prefix_sums_df.withColumn("chain", col("chain") + new_chain_flag)
    )
    chains_df = chain_members_df.groupBy("conversation", "chain").agg(
        F.min("number").alias("head"),
        count("*").alias("length"),
        min_by("parent", "number").alias("fork"),
    )
    chains_df = materialize(chains_df)

    entry_steps_df = _rank_by_pointer_jumping(
        _build_euler_tour(chains_df, chain_members_df)
    ).filter("step % 2 = 0")
    offsets_df = entry_steps_df.selectExpr(
        "conversation", "step div 2 as chain", "passed"
    ).join(chains_df, ["conversation", "chain"])
    positions_df = chain_members_df.join(offsets_df, ["conversation", "chain"])
    positions_df = positions_df.selectExpr(
        "conversation", "number", "passed + number - head as position"
    )
    joined_df = messages_df.join(positions_df, ["conversation", "number"], "left")
    return joined_df.withColumn("position", coalesce("position", "number"))


def _entry_step(chain_col: str) -> Column:
    return 2 * col(chain_col)


def _exit_step(chain_col: str) -> Column:
    return 2 * col(chain_col) + 1


def _build_euler_tour(chains_df: DataFrame, chain_members_df: DataFrame) -> DataFrame:
    """Return each tour ``step``, its predecessor (``before``) and the message count between them (``passed``)."""
    forks_df = chain_members_df.select("conversation", "number", "chain").toDF(
        "conversation", "fork", "trunk"
    )
    # A chain's branches are visited after its last message, in descending order of fork point.
    branches_df = materialize(chains_df.join(forks_df, ["conversation", "fork"]))
    ranked_df = with_prefix_sums(
        branches_df,
        ["conversation", "trunk"],
        [desc("fork"), "head"],
        {"place": lit(1)},
    )
    ranked_df = materialize(ranked_df.select("conversation", "trunk", "place", "chain"))

    # A chain with n branches has n + 1 tour edges. Each links the chain's entry or a branch's exit to the next
    # branch's entry or the chain's exit.
    join_keys = ["conversation", "trunk", "place"]
    first_edges_df = chains_df.select(
        "conversation", "chain", lit(0), _entry_step("chain"), "length"
    )
    later_edges_df = ranked_df.select(
        "conversation", "trunk", col("place") + 1, _exit_step("chain"), lit(0)
    )
    edges_df = (
        first_edges_df.union(later_edges_df)
        .toDF(*join_keys, "before", "passed")
        .join(ranked_df, join_keys, "left")
    )
    step = coalesce(_entry_step("chain"), _exit_step("trunk"))
    return edges_df.select("conversation", step.alias("step"), "before", "passed")


def _rank_by_pointer_jumping(steps_df: DataFrame) -> DataFrame:
    """Accumulate ``passed`` by doubling each step's jump distance until it points to step 0.

    Completed conversations are excluded from later iterations.
    """
    step_counts_df = steps_df.groupBy("conversation").agg(count("*").alias("n_steps"))
    steps_df = materialize(steps_df.join(materialize(step_counts_df), "conversation"))
    jump_distance = 1
    completed_dfs = []
    while not (pending_df := steps_df.filter(col("n_steps") > jump_distance)).isEmpty():
        completed_dfs.append(steps_df.filter(col("n_steps") <= jump_distance))
        predecessors_df = pending_df.selectExpr(
            "conversation", "step as before", "before as further", "passed as more"
        )
        updated_df = pending_df.join(
            predecessors_df, ["conversation", "before"], "left"
        ).selectExpr(
            "conversation",
            "step",
            "coalesce(further, 0) as before",
            "passed + coalesce(more, 0) as passed",
            "n_steps",
        )
        steps_df = materialize(updated_df)
        jump_distance = 2 * jump_distance
    return reduce(DataFrame.union, completed_dfs, steps_df).drop("n_steps")
