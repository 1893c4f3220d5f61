"""Parent-pointer hierarchies (employee to supervisor): chains to the top and team sizes.

Both jobs use pointer jumping: each round joins the table with itself so that every
node's pointer skips twice as far, so a hierarchy of depth d needs about log2(d) rounds
instead of d. Every round's state is checkpointed to the shared checkpoint folder, which
bounds the plan and lets a lost executor recompute only the current round.

Links to ids that are not in the table lead nowhere. A chain that revisits a node (a
cycle) is detected after log2(n) + 1 rounds, when its hop count exceeds the node count.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import cut_lineage


def _links(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(node, up, dangling): ``up`` is the parent when it is a known node, else NULL;
    ``dangling`` marks a non-NULL parent id that matches no node."""
    known = nodes.select(F.col(id_col).alias("_known"))
    base = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("_parent"))
    joined = base.join(known, F.col("_parent") == F.col("_known"), "left")
    return joined.select(
        "node",
        F.when(F.col("_known").isNotNull(), F.col("_parent")).alias("up"),
        (F.col("_parent").isNotNull() & F.col("_known").isNull()).alias("dangling"),
    )


def _max_rounds(n: int) -> int:
    return max(1, math.ceil(math.log2(max(n, 2)))) + 2


def reporting_chain(
    nodes: DataFrame, id_col: str = "emp_id", parent_col: str = "supervisor_id"
) -> DataFrame:
    """For each node: the top of its chain (``head_id``), the hops to it (``depth``) and
    whether the chain ended at an unknown parent id (``broken``).

    The chain stops at a node whose parent is NULL or unknown; that node is the head.
    Chains that enter a cycle get NULL in all three columns. ``id_col`` must be unique.
    """
    links = _links(nodes, id_col, parent_col)
    n = links.count()
    state = links.select(
        "node",
        F.col("up").alias("ptr"),
        F.when(F.col("up").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("hops"),
        F.when(F.col("up").isNull(), F.col("node")).alias("head"),
        F.when(F.col("up").isNull(), F.col("dangling")).alias("broken"),
        F.col("up").isNull().alias("done"),
    )
    moving = state = cut_lineage(state)
    finished = []  # each node is stored again only while its pointer still moves
    for _ in range(_max_rounds(n)):
        if moving.where(~F.col("done")).limit(1).count() == 0:
            break
        look = state.select(
            F.col("node").alias("t"),
            F.col("ptr").alias("t_ptr"),
            F.col("hops").alias("t_hops"),
            F.col("head").alias("t_head"),
            F.col("broken").alias("t_broken"),
            F.col("done").alias("t_done"),
        )
        frontier = moving.where(~F.col("done")).join(look, F.col("ptr") == F.col("t"), "inner")
        stepped = frontier.select(
            "node",
            F.when(~F.col("t_done"), F.col("t_ptr")).alias("ptr"),
            (F.col("hops") + F.col("t_hops")).alias("hops"),
            F.when(F.col("t_done"), F.col("t_head")).alias("head"),
            F.when(F.col("t_done"), F.col("t_broken")).alias("broken"),
            F.col("t_done").alias("done"),
        )
        finished.append(moving.where("done"))
        moving = cut_lineage(stepped)
        state = reduce(DataFrame.union, finished, moving)
    return state.select(
        F.col("node").alias(id_col),
        F.when(F.col("done"), F.col("head")).alias("head_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("broken")).alias("broken"),
    )


def _jump_tables(edges: DataFrame, max_levels: int) -> tuple[list[DataFrame], bool]:
    """([J_0, J_1, ...], reached_empty) with J_k = (node, anc): the ancestor exactly 2^k
    hops up. Stops at the first empty level (then the links have no cycle) or after
    ``max_levels`` levels."""
    tables = [cut_lineage(edges, "jump")]
    for _ in range(max_levels):
        last = tables[-1]
        nxt = last.join(
            last.select(F.col("node").alias("_mid"), F.col("anc").alias("_anc2")),
            F.col("anc") == F.col("_mid"),
            "inner",
        ).select("node", F.col("_anc2").alias("anc"))
        nxt = cut_lineage(nxt, "jump")
        if nxt.limit(1).count() == 0:
            return tables, True
        tables.append(nxt)
    return tables, False


def _push(weights: DataFrame, jump: DataFrame) -> DataFrame:
    """(node, w) summed onto each node's ancestor in ``jump``: (anc, sum of w)."""
    return (
        jump.join(weights, "node", "inner")
        .groupBy(F.col("anc").alias("node"))
        .agg(F.sum("w").alias("pushed"))
    )


def _descendant_counts(nodes: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """(node, n_below) on an acyclic forest, from its jump tables J_0, J_1, ...

    Binary lifting instead of pairs: with weights w = 1, repeat ``w += push(w, J_k)`` for
    k from the top level down to 0, then the answer is ``push(w, J_0)``: a node's weight
    then counts itself and everything that reaches it within fewer hops than the
    remaining levels cover. Every step is a join and a grouped sum over at most n rows,
    and no (descendant, ancestor) pair is ever listed.
    """
    weights = nodes.select("node", F.lit(1).cast("long").alias("w"))
    for jump in reversed(tables):
        pushed = _push(weights, jump)
        weights = cut_lineage(
            weights.join(pushed, "node", "left").select(
                "node", (F.col("w") + F.coalesce(F.col("pushed"), F.lit(0))).alias("w")
            ),
            "weights",
        )
    below = _push(weights, tables[0])
    return nodes.join(below, "node", "left").select(
        "node", F.coalesce(F.col("pushed"), F.lit(0)).cast("long").alias("n_below")
    )


def _cycle_members(links: DataFrame, chains: DataFrame, id_col: str) -> DataFrame:
    """(node, cycle_id) for nodes that lie on a cycle; cycle_id is the smallest node id."""
    basin = links.join(
        chains.where(F.col("head_id").isNull()).select(F.col(id_col).alias("node")), "node", "inner"
    ).select("node", F.col("up").alias("anc"))
    basin = cut_lineage(basin)
    size = basin.count()
    if size == 0:
        return basin.select("node", F.col("anc").alias("cycle_id")).limit(0)
    rounds = max(1, math.ceil(math.log2(size))) + 1
    jump = basin
    for _ in range(rounds):
        jump = cut_lineage(
            jump.join(
                jump.select(F.col("node").alias("_mid"), F.col("anc").alias("_anc2")),
                F.col("anc") == F.col("_mid"),
            ).select("node", F.col("_anc2").alias("anc"))
        )
    on_cycle = jump.select(F.col("anc").alias("node")).distinct()
    ring = basin.join(on_cycle, "node", "inner").select(
        "node", "anc", F.col("node").alias("low")
    )
    for _ in range(rounds):
        ring = cut_lineage(
            ring.join(
                ring.select(F.col("node").alias("_mid"), F.col("anc").alias("_anc2"), F.col("low").alias("_low2")),
                F.col("anc") == F.col("_mid"),
            ).select("node", F.col("_anc2").alias("anc"), F.least("low", "_low2").alias("low"))
        )
    return ring.select("node", F.col("low").alias("cycle_id"))


def team_sizes(
    nodes: DataFrame, id_col: str = "emp_id", parent_col: str = "supervisor_id"
) -> DataFrame:
    """For each node: direct reports (``n_direct``) and all nodes below it at any depth
    (``n_total``), never counting the node itself, even on a cycle.

    Nodes on a cycle are reached from every node of that cycle and from everything that
    hangs below it, so they all share the cycle's total (less themselves). Cycles are
    found among the nodes whose chain has no head, then cut, and the rest is counted on
    the resulting forest. When the jump tables run empty, the links have no cycle and
    that search is skipped.
    """
    links = cut_lineage(_links(nodes, id_col, parent_col), "links")
    ids = links.select("node")
    n = links.count()
    direct = (
        nodes.where(F.col(parent_col).isNotNull())
        .groupBy(F.col(parent_col).alias("node"))
        .agg(F.count(F.lit(1)).alias("n_direct"))
    )
    edges = links.where(F.col("up").isNotNull()).select("node", F.col("up").alias("anc"))
    tables, acyclic = _jump_tables(edges, _max_rounds(n))
    if acyclic:
        cycles = links.select("node", F.col("up").alias("cycle_id")).limit(0)
    else:
        chains = reporting_chain(nodes, id_col, parent_col)
        cycles = cut_lineage(_cycle_members(links, chains, id_col), "cycles")
        forest_edges = edges.join(cycles.select("node"), "node", "left_anti")
        tables, _ = _jump_tables(forest_edges, _max_rounds(n))
    below = cut_lineage(_descendant_counts(ids, tables), "below")
    ring_totals = (
        below.join(cycles, "node", "inner")
        .groupBy("cycle_id")
        .agg((F.sum(F.col("n_below") + 1) - 1).alias("ring_total"))
    )
    on_ring = cycles.join(ring_totals, "cycle_id", "inner").select("node", "ring_total")
    return (
        below.join(on_ring, "node", "left")
        .join(direct, "node", "left")
        .select(
            F.col("node").alias(id_col),
            F.coalesce(F.col("n_direct"), F.lit(0)).cast("long").alias("n_direct"),
            F.coalesce(F.col("ring_total"), F.col("n_below")).cast("long").alias("n_total"),
        )
    )
