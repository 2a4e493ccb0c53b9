"""Graph traversal using a number of joins logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from roomtide.sources.scratch import store

# The jumps in a pass share one shuffle of the materialized paths and quadruple their length.
_JUMPS_PER_PASS = 3


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from each unique ``node`` until it is null or references a missing node.

    Returns ``node``, its ``root`` and the number of ``steps`` to it; both are null if the path
    enters a cycle. Uses pointer jumping: each path is extended by the materialized path of the node
    it has reached, so its length multiplies on every pass. A terminating path has nodes at every
    distance from its root, so once a pass resolves no new paths, the rest must lead into cycles.
    """
    parent_lookup = nodes.select(col("node").alias("parent"), col("node").alias("root"))
    paths = nodes.join(parent_lookup, "parent", "left").select(
        "node",
        coalesce("root", "node").alias("root"),
        col("root").isNotNull().cast("long").alias("steps"),
        col("root").isNull().alias("ended"),
    )
    prev_resolved_count = 0
    while True:
        paths = store(paths)
        resolved_count, total_count = paths.select(
            count_if("ended"), count("*")
        ).first()
        if resolved_count in (prev_resolved_count, total_count):
            result_cols = (
                when(col("ended"), col(name)).alias(name) for name in ("root", "steps")
            )
            return paths.select("node", *result_cols)
        prev_resolved_count = resolved_count
        jump_lookup = paths.toDF("root", "next", "more", "ends")
        active_paths = paths.filter(~col("ended"))
        for _ in range(_JUMPS_PER_PASS):
            active_paths = active_paths.join(jump_lookup, "root").select(
                "node",
                col("next").alias("root"),
                (col("steps") + col("more")).alias("steps"),
                col("ends").alias("ended"),
            )
        paths = paths.filter("ended").union(active_paths)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its component's smallest node, as ``root``.

    Each pass links every node to its smallest neighbour, if that is smaller than the node itself,
    and contracts the resulting trees. The number of nodes that still have edges at least halves
    every two passes.
    """
    edges = store(
        edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    )
    labels = None
    while True:
        neighbours = edges.union(edges.select("b", "b")).toDF("node", "other")
        min_neighbours = neighbours.groupBy("node").agg(F.min("other").alias("other"))
        parent = when(col("other") != col("node"), col("other")).alias("parent")
        roots = find_roots(store(min_neighbours.select("node", parent))).select(
            "node", "root"
        )
        labels = store(
            roots if labels is None else _replace_with_roots(labels, "root", roots)
        )
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", roots), "b", roots
        )
        edges = store(
            contracted.filter(col("a") != col("b"))
            .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            return labels


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = df.join(roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)
