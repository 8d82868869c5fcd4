"""Connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from tidemark.llm.stages import stored, workspace
from tidemark.operators.joins import join_summary


def find_local_roots(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node in each node's component, using in-memory union-find.

    This lets a task emit one edge per node, regardless of how many edges it found.
    """
    roots = np.arange(num_nodes)
    for left, right in edge_batches:
        while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Repoint each node and its other parents to the smallest parent of its smallest parent.

    If the smallest parent has no parent, it is the target itself. Connected components are
    preserved. The ``moved`` column flags new edges.
    """
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("best"))
    grandparents = min_parents.select(
        col("node").alias("best"), col("best").alias("grandparent")
    )
    joined = join_summary(
        join_summary(edges, min_parents, ["node"]), grandparents, ["best"], "left"
    )
    is_min_parent = col("parent") == col("best")
    return joined.groupBy(
        when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
        coalesce("grandparent", "best").alias("parent"),
    ).agg(F.max(~is_min_parent | isnotnull("grandparent")).alias("moved"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``input_edges`` has the columns ``left`` and ``right``. Each iteration shortens the paths to the
    roots without increasing the edge count or collecting a node's neighbours in a single task.
    """
    edges = input_edges.filter(col("left") != col("right")).select(
        greatest("left", "right").alias("node"), least("left", "right").alias("parent")
    )
    with workspace(input_edges.sparkSession) as materialize:
        edges = materialize(edges.distinct().withColumn("moved", lit(True)))
        while edges.agg(F.max("moved")).first()[0]:
            edges = materialize(_contract_edges(edges))
        return stored(edges.select("node", col("parent").alias("root")))
