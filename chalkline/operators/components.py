"""Connected components of a graph given as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, when

from chalkline.scratch import working_folder


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with a neighbour in the undirected ``edge_list`` (``a``, ``b``).

    A component's id is its smallest node. Self-loops and edges with a null endpoint are ignored.

    Alternates large-star and small-star steps until convergence (Kiveris et al., "Connected components in
    MapReduce and beyond"). Neither step adds edges, and each iteration halves a chain. Both are an
    aggregate and a join, so a high-degree node is partially aggregated before the shuffle and split by
    adaptive query execution; adjacency lists are never collected. Every iteration is written to shared storage,
    which truncates the lineage and survives executor loss.
    """
    spark = edge_list.sparkSession
    node = col("node")
    parent = col("parent")
    min_node = col("lowest")
    edges = edge_list.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )

    with working_folder(spark, "components") as work_dir:
        for iteration in count():
            edges.distinct().write.parquet(f"{work_dir}/edges_{iteration}")
            edges = spark.read.schema(edges.schema).parquet(
                f"{work_dir}/edges_{iteration}"
            )
            nodes = (
                edges.select(explode(array(node, parent)).alias("node"), parent)
                .groupBy("node")
                .agg(F.min(parent).alias("lowest"), F.count("*").alias("degree"))
            )
            nodes.write.parquet(f"{work_dir}/nodes_{iteration}")
            nodes = spark.read.schema(nodes.schema).parquet(
                f"{work_dir}/nodes_{iteration}"
            )

            # Converged once the graph is a forest of stars: every node with a smaller neighbour has degree 1.
            if nodes.filter((min_node < node) & (col("degree") > 1)).count() == 0:
                return nodes.select("node", min_node.alias("component")).checkpoint()

            # Large star: connect each node's larger neighbours to the smallest node in its neighbourhood.
            large_star = edges.join(
                nodes.select(node.alias("parent"), min_node), "parent"
            ).select("node", min_node.alias("parent"))
            # Small star: connect each node and its other parents to its smallest parent.
            min_parents = large_star.groupBy("node").agg(F.min(parent).alias("lowest"))
            edges = large_star.join(min_parents.hint("rebalance"), "node").select(
                when(parent == min_node, node).otherwise(parent).alias("node"),
                min_node.alias("parent"),
            )
