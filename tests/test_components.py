"""Components of long chains and of graphs with one very popular node."""

import random

from pyspark.sql import functions as F

from sokoflow.plans.components import _jump, connected_components


def test_long_shuffled_chain_is_one_component(spark):
    ids = list(range(401))
    random.Random(3).shuffle(ids)
    rows = connected_components(spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")).collect()
    assert sorted(r.node for r in rows) == list(range(401))
    assert {r.component for r in rows} == {0}


def test_star_around_the_largest_id_and_ignored_edges(spark):
    edges = [(i, 900) for i in range(60)] + [(5, 5), (901, 902), (902, 901), (None, 3)]
    rows = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert rows == {**{i: 0 for i in range(60)}, 900: 0, 901: 901, 902: 901}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).collect() == []


def test_nodes_are_never_broadcast(spark, capsys):
    hooks = spark.range(100).select(F.col("id").alias("node"), (F.col("id") - 1).alias("to"))
    _jump(hooks, hooks).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
