"""Connected components, for grouping assemblies that share contigs and proteins that share matches."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from contigrade.functions.skew import LOOKUP_ROWS, salted_join
from contigrade.scratch import checkpoint_dataframe, new_work_dir


def connected_components(graph: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node of their component.

    ``graph`` is an edge list with columns ``node`` and ``other``. The result has ``node`` and ``component``
    and omits each component's smallest node, which is its own label.

    Implements the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). Long paths halve with every iteration, the edge count never grows, and
    high-degree nodes are only joined through a pre-aggregated minimum. There is one minimum per node and they
    change with every iteration, so they use a shuffle join and are never collected to the driver.
    """
    spark = graph.sparkSession
    work_dir = new_work_dir(spark, "components")
    # From here on, every edge points from the larger node to the smaller one.
    edges = graph.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )

    for iteration in itertools.count():
        edges.filter(col("node") != col("other")).distinct().write.parquet(
            f"{work_dir}/{iteration}"
        )
        edges = spark.read.schema(edges.schema).parquet(f"{work_dir}/{iteration}")

        symmetric_edges = edges.unionByName(edges.toDF("other", "node"))
        node_stats = symmetric_edges.groupBy("node").agg(
            least(F.min("other"), col("node")).alias("smallest"),
            count("*").alias("degree"),
        )
        # Converged once every component is a star: any node with a smaller neighbour has degree 1.
        if node_stats.filter(
            (col("smallest") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return edges.withColumnRenamed("other", "component")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star = salted_join(
            edges.toDF("other", "node"),
            node_stats.drop("degree"),
            ["node"],
            "other",
            LOOKUP_ROWS,
        )
        edges = checkpoint_dataframe(
            large_star.select(
                col("other").alias("node"), col("smallest").alias("other")
            )
        )

        # Small-star: connect each node and its smaller neighbours to their minimum.
        min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
        small_star = salted_join(edges, min_neighbours, ["node"], "other", LOOKUP_ROWS)
        source_node = when(col("other") == col("smallest"), col("node")).otherwise(
            col("other")
        )
        edges = small_star.select(
            source_node.alias("node"), col("smallest").alias("other")
        )
