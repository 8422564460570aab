"""Households linked by shared phone numbers, through chains of shared numbers.

The grouping is the connected components of the graph whose nodes are
households and whose edges join households that list the same cleaned
phone. Edges are built as a star per phone (every household to the phone's
smallest household), never as all pairs, so a phone shared by millions of
rows costs one edge per household. Components are found with the
alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), which converge in
O(log^2 n) rounds; each round is two joins and two aggregations. Rounds stop
as soon as the edges form a star forest (checked with one semi join and one
count), so no round is spent confirming the result. Each round's edges are
checkpointed to the shared checkpoint folder so lineage does not grow with
the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.sources.storage import checkpoint_root

# Tasks that share the rows of one key in a join with its aggregate.
SPREAD = 8


def join_spread(rows: DataFrame, found: DataFrame, key: str, by: str) -> DataFrame:
    """Join rows to the one row that found has per key, a frequent key's rows spread over SPREAD tasks by column `by`."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int"))
    copies = found.withColumn("salt", F.explode(F.array(*[F.lit(i) for i in range(SPREAD)])))
    return salted.join(copies, on=[key, "salt"]).drop("salt")


def phone_star_edges(links: DataFrame, node: str, shared: str) -> DataFrame:
    """Edges (src, dst), dst < src: each node to the smallest node sharing a value."""
    pairs = links.select(F.col(node).alias("n"), F.col(shared).alias("s")).filter(
        F.col("n").isNotNull() & F.col("s").isNotNull()).distinct()
    smallest = pairs.groupBy("s").agg(F.min("n").alias("m"))
    edges = join_spread(pairs, smallest, "s", "n").select(F.col("n").alias("src"), F.col("m").alias("dst"))
    return edges.filter(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = (join_spread(both, smallest, "src", "dst").filter(F.col("dst") > F.col("src"))
           .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
    return out.filter(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    smallest = oriented.groupBy("u").agg(F.min("v").alias("m"))
    moved = join_spread(oriented, smallest, "u", "v").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    own = smallest.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    out = moved.unionByName(own)
    return out.filter(F.col("src") != F.col("dst")).distinct()


def is_star_forest(edges: DataFrame) -> bool:
    """Whether every edge points straight at a root, each node at exactly one.

    Edges always point from a larger node to a smaller one and every round
    keeps the connected components, so a star forest is the end state: each
    star is one component and its center is the component's smallest node.
    """
    targets_that_point = edges.join(edges.select(F.col("src").alias("dst")).distinct(),
                                    on="dst", how="left_semi")
    if not targets_that_point.isEmpty():
        return False
    return edges.groupBy("src").count().filter(F.col("count") > 1).isEmpty()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node on an edge; label = smallest node of its component."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    current = edges.checkpoint()
    while not is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    pointed = current.select("src", F.col("dst").alias("label"))
    roots = current.select(F.col("dst").alias("src")).distinct().withColumn("label", F.col("src"))
    return pointed.unionByName(roots).select(F.col("src").alias("node"), "label")


def linked_groups(links: DataFrame, node: str, shared: str) -> DataFrame:
    """Per node: group_id (smallest node of its group) and group_size.

    Nodes with no shared value form a group of their own.
    """
    nodes = links.select(F.col(node).alias("node")).filter(F.col("node").isNotNull()).distinct()
    labels = component_labels(phone_star_edges(links, node, shared))
    grouped = nodes.join(labels, on="node", how="left").select(
        "node", F.coalesce("label", "node").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return join_spread(grouped, sizes, "group_id", "node").select(
        F.col("node").alias(node), "group_id", "group_size")
