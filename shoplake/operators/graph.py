"""Connected components of sellers linked through shared products.

The graph is kept bipartite (seller - product edges) instead of expanding
seller pairs, whose number grows with the square of a product's sellers.
Labels spread by minimum: each product takes the smallest label of its
sellers, each seller the smallest label of its products and then the label
of the seller its label names (pointer jumping), until nothing changes.
Every round is a few joins and aggregations that combine map-side; the
labels are checkpointed each round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, materialize


def min_label_components(edges: DataFrame, nodes: DataFrame, left: str, right: str) -> DataFrame:
    """(``left``, component): the smallest ``left`` id reachable through shared ``right`` ids.

    ``edges`` holds distinct (left, right) pairs; ``nodes`` every left id,
    linked or not.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint(eager=True)
    labels = nodes.select(left, F.col(left).alias("label")).checkpoint(eager=True)
    while True:
        right_labels = (edges.join(labels, left)
                        .groupBy(right).agg(F.min("label").alias("label")))
        offered = (edges.join(right_labels, right)
                   .groupBy(left).agg(F.min("label").alias("offer")))
        hooked = labels.join(offered, left, "left").select(
            left, F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("_old"))
        # Pointer jumping: a node also takes the label of the node its label names,
        # so a long chain settles in about log(length) rounds instead of length.
        target = hooked.select(F.col(left).alias("_target"), F.col("label").alias("_jump"))
        updated = (hooked.join(target, hooked["label"] == target["_target"], "left")
                   .select(left, F.least("label", F.coalesce("_jump", "label")).alias("label"),
                           (F.least("label", F.coalesce("_jump", "label")) < F.col("_old")).alias("_moved"))
                   .checkpoint(eager=True))
        labels = updated.select(left, "label")
        if updated.filter(F.col("_moved")).limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")


def seller_overlap_components(items: DataFrame) -> DataFrame:
    """Per seller: the smallest seller id of its component and the component's size."""
    sellers = items.filter(F.col("seller_id").isNotNull()).select("seller_id").distinct()
    edges = (items.filter(F.col("seller_id").isNotNull() & F.col("product_id").isNotNull())
             .select("seller_id", "product_id").distinct())
    components = min_label_components(edges, sellers, "seller_id", "product_id")
    # Stored, so that Spark can split the sellers of one giant component in the join.
    sizes = materialize(components.groupBy("component").agg(F.count(F.lit(1)).alias("component_sellers")))
    return components.join(sizes, "component").select("seller_id", "component", "component_sellers")
