"""Connected components and size-checked work on them, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.operators.joins import BROADCAST_NUMBERS
from lineforge.sources.workspace import shared_dir

#: A node with more than this share of all edges is joined by broadcast; there can be no more than twice as many of them.
FREQUENT = 1 / 10_000
#: Edges that a task reads or writes, so that few edges do not make many tiny files.
TASK_EDGES = 1_000_000
#: Members of a family that one task compares with one another.
TASK_MEMBERS = 4096


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, numbers: int) -> DataFrame:
    """Mark ``df`` for broadcast if it holds few ``numbers`` in all; else Spark shuffles the join."""
    return F.broadcast(df) if numbers <= BROADCAST_NUMBERS else df


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column, whatever its case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_least(pairs: DataFrame, neighbours: DataFrame, node: str, total: int) -> DataFrame:
    """``pairs`` with ``least``, the smallest neighbour of their column ``node``.

    ``neighbours`` lists ``node`` and ``low``. The pairs of a frequent node stay where they are and get its
    smallest neighbour by broadcast, so they never meet in one task.
    """
    least = neighbours.groupBy(node).agg(F.min("low").alias("least"), F.count("*").alias("n"))
    frequent = F.col("n") > FREQUENT * total
    known = pairs.join(F.broadcast(least.where(frequent).drop("n")), node, "left")
    others = known.where("least is null").drop("least").join(least.where(~frequent).drop("n"), node)
    return known.where("least is not null").unionByName(others)


def in_few_tasks(edges: DataFrame, total: int) -> DataFrame:
    """``edges`` in no more tasks than their number asks for; large tables keep their tasks."""
    return edges.coalesce(total // TASK_EDGES + 1)


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, named by its smallest node.

    ``edges`` has two columns of long ids; the result has ``node`` and ``component``. In each round,
    nodes hand their smallest neighbour to the larger neighbours, then to the smaller ones, until
    every node is tied to the smallest of its component. The number of rounds grows with the
    logarithm of the longest path.
    """
    a, b = edges.columns
    state, before = stored(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct()), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, state = now, in_few_tasks(state, now[0])
        both = state.select(F.col("high").alias("node"), "low").unionByName(state.select(F.col("low").alias("node"), F.col("high").alias("low")))
        large = with_least(state.withColumnRenamed("low", "node"), both, "node", now[0])
        large = stored(in_few_tasks(large.select("high", F.least("node", "least").alias("low")).distinct(), now[0]))
        small = with_least(large, large, "high", now[0]).select(F.explode(F.array(F.struct(F.col("high"), F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        state = stored(in_few_tasks(small.select("e.high", "e.low").where("high != low").distinct(), now[0]))
    roots = state.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return state.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def divided(families: DataFrame, links: DataFrame, members: int = TASK_MEMBERS) -> DataFrame:
    """``families`` (``node``, ``component``) with each one of more than ``members`` replaced by its stars.

    A star is what ``links`` (``node``, ``centre``) ties to one centre. A node can be in several stars, but only in as
    many as it has links, however large its family is. Any two nodes that have to meet must share a centre.
    """
    large = F.broadcast(families.groupBy("component").agg(F.count("*").alias("size")).where(F.col("size") > members).select("component"))
    chained = families.join(large, "component", "left_semi").select("node")
    stars = links.join(chained, "node", "left_semi").select("node", F.col("centre").alias("component"))
    shared = stars.groupBy("component").agg(F.count("*").alias("size")).where("size > 1").select("component")
    return families.join(large, "component", "left_anti").select("node", "component").unionByName(stars.join(shared, "component", "left_semi").select("node", "component"))


def tasks_of(families: DataFrame, members: int = TASK_MEMBERS) -> DataFrame:
    """Deal the members of families (``node``, ``component``) to tasks in which every pair of a family meets.

    Small families share a task. A family of more than ``members`` is cut into parts, and every two
    parts meet in a task of their own, so no task holds more than about twice that number. Columns:
    ``node``, ``component``, ``task``.
    """
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    total = families.count()
    sized = families.join(broadcast_if_small(sizes, 2 * total), "component")
    parts = F.ceil(F.col("size") / members).cast("int")
    own = F.pmod(F.xxhash64("node"), parts)
    shared = F.pmod(F.xxhash64("component"), F.lit(max(1, 4 * total // members)))
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    return sized.withColumns({"parts": parts, "own": own}).select("node", "component", "parts", "own", other.alias("other")).select(
        "node", "component",
        F.when(F.col("parts") == 1, F.xxhash64(F.lit("shared"), shared if total else F.lit(0))).otherwise(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))).alias("task"),
    )
