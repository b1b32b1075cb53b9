"""Connected components of one large graph or many small ones, by randomised contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_dir
from quarry.sources.tables import stored


def connected_components(edges: DataFrame, graph_keys: list[str], src: str, dst: str) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``edges`` lists undirected edges (src, dst) inside graphs identified by
    ``graph_keys``; each graph is labelled on its own. Every round merges each vertex into
    the first of itself and its neighbours: first by id, which settles stars around a
    smallest vertex at once, then by a new random order each time. That removes a constant
    share of the vertices whatever the graph's shape, so a long chain takes a number of
    rounds that grows with the logarithm of its length. The loop ends when no edge is left.

    The remaining edges and each round's merges are written as tables in the shared
    checkpoint folder and read back. Plans then stay short, a lost executor re-reads files,
    and Spark plans every round by the tables' real sizes: a checkpointed frame would keep
    the estimate of its own joins, which multiplies from round to round without end.
    Returns (graph_keys..., vertex, component). Vertices without an edge to another one,
    such as those with only loops, are not listed.
    """
    keys = list(graph_keys)
    folder = new_run_dir(edges.sparkSession, "connected_components")
    pairs = edges.select(*keys, F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    # Both directions come from one row; a union of two selections would compute the edges twice.
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    left = stored(pairs.select(*keys, F.inline(both)).distinct(), f"{folder}/edges-0")
    merges: list[DataFrame] = []
    while not left.isEmpty():
        turn = len(merges)

        def placed(vertex: str, turn: int = turn) -> Column:
            order = F.xxhash64(vertex, F.lit(turn)) if turn else F.lit(0)
            return F.struct(order.alias("order"), F.col(vertex).alias("id"))

        into = stored(left.groupBy(*keys, "a").agg(F.min(placed("b")).alias("__first"))
                      .select(*keys, "a", F.least(placed("a"), "__first")["id"].alias("into")), f"{folder}/merges-{turn}")
        merges.append(into)
        left = stored(left.join(into, [*keys, "a"]).select(*keys, F.col("into").alias("__a"), F.col("b").alias("a"))
                      .join(into, [*keys, "a"]).select(*keys, F.col("__a").alias("a"), F.col("into").alias("b"))
                      .where(F.col("a") != F.col("b")).distinct(), f"{folder}/edges-{turn + 1}")
    if not merges:
        return left.select(*keys, F.col("a").alias("vertex"), F.col("b").alias("component"))
    # Follow the merges back from the last round to the original vertices.
    ends = merges.pop()
    while merges:
        later = ends.select(*keys, F.col("a").alias("into"), F.col("into").alias("__end"))
        ends = stored(merges.pop().join(later, [*keys, "into"], "left")
                      .select(*keys, "a", F.coalesce("__end", "into").alias("into")), f"{folder}/ends-{len(merges)}")
    smallest = ends.groupBy(*keys, "into").agg(F.min("a").alias("component"))
    return ends.join(smallest, [*keys, "into"]).select(*keys, F.col("a").alias("vertex"), "component")
