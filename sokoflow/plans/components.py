"""Connected components of a graph held in tables, for graphs of any size and chains of any length.

Every round hooks each node onto its smallest neighbour with a smaller id, follows those hooks to
their ends by pointer jumping, and rewrites the edges between what is left. Edges inside a merged
group disappear, so the graph shrinks until no edge is left; there is no limit on rounds. The
minimum per node is a partial aggregate, so a node with very many edges costs one row per task.
Tables of node ids take several times their file size in memory, so joins merge instead of broadcasting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokoflow.plans.materialize import Stages


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges (hi, lo) with hi > lo; loops and edges with a null end are left out."""
    return edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).distinct()


def _jump(left: DataFrame, hooks: DataFrame) -> DataFrame:
    """Replace ``to`` by the node that ``to`` itself hooks onto, where it does."""
    onward = hooks.select(F.col("node").alias("__via"), F.col("to").alias("__next"))
    return left.join(onward.hint("merge"), F.col("to") == F.col("__via"), "left").select(
        "node", F.coalesce("__next", "to").alias("to"), F.col("__next").isNotNull().alias("moved")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with edges (src, dst); ids may be of any ordered type.

    Returns one row (node, component) for every node that has an edge to another node, where
    ``component`` is the smallest node id it can reach. Loops and edges with a null end are ignored,
    repeated edges count once, and an empty edge table gives an empty result.
    """
    stages = Stages(edges.sparkSession, "components")
    pairs = stages.write(_ordered(edges))
    rounds = []
    while not pairs.isEmpty():
        hooks = stages.write(pairs.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("to")))
        moving = True
        while moving:
            jumped = stages.write(_jump(hooks, hooks))
            moving = not jumped.filter("moved").isEmpty()
            stages.drop(hooks)
            hooks = jumped
        rounds.append(hooks)
        ends = hooks.select("node", "to").hint("merge")
        relabelled = pairs.join(ends.toDF("hi", "__hi"), "hi", "left").join(ends.toDF("lo", "__lo"), "lo", "left").select(
            F.coalesce("__hi", "hi").alias("src"), F.coalesce("__lo", "lo").alias("dst")
        )
        left = stages.write(_ordered(relabelled))
        stages.drop(pairs)
        pairs = left
    if not rounds:
        return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    members = rounds[-1].select("node", "to")
    for hooks in reversed(rounds[:-1]):
        members = members.unionByName(_jump(hooks, members).select("node", "to"))
    members = stages.write(members)
    stages.drop_all(keep=(members,))
    return members.unionByName(members.select(F.col("to").alias("node"), "to").distinct()).withColumnRenamed("to", "component")
