"""Connected components of an edge list, computed by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.operators.joins import join_summary
from tickbook.sources.scratch import materialize


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Point each node to its grandparent and reassign its other edges to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    grandparents = min_parents.toDF("parent", "grandparent")
    joined_df = join_summary(
        join_summary(edges, min_parents, ["node"]), grandparents, ["parent"], "left"
    )
    is_min_parent = F.col("parent") == F.col("lowest")
    src = F.when(is_min_parent, F.col("node")).otherwise(F.col("lowest"))
    dst = F.coalesce("grandparent", "parent")
    return joined_df.groupBy(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    ).agg(F.bool_or(~is_min_parent | F.col("grandparent").isNotNull()).alias("moved"))


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have non-null ``left`` and ``right`` columns. Each iteration halves path lengths
    and is materialized, so losing an executor costs at most one iteration. The edge count never
    increases.
    """
    current_edges = materialize(
        edges.select(
            F.greatest("left", "right").alias("node"),
            F.least("left", "right").alias("parent"),
            F.lit(True).alias("moved"),
        ),
        "links",
    )
    while not current_edges.where("moved").isEmpty():
        non_loop_edges = current_edges.where(F.col("node") != F.col("parent")).drop(
            "moved"
        )
        current_edges = materialize(_contract_edges(non_loop_edges), "links")
    return current_edges.select("node", F.col("parent").alias("root"))
