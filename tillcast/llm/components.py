"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillcast.operators.skew import salt
from tillcast.session import checkpoint_dataframe


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour to its edges as ``least``. Salting avoids skew from high-degree nodes."""
    salted = edges.withColumn("salt", salt(edges, ["neighbour"]))
    min_neighbours = (
        salted.groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.collect_set("salt").alias("salts"))
        .select("node", "least", F.explode("salts").alias("salt"))
    )
    return salted.join(min_neighbours.hint("merge"), ["node", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    ``unsettled`` flags edges showing that the graph has not converged to stars: the parent has its own
    parent, or the child has multiple parents.
    """
    bidirectional_edges = F.array(
        F.struct(F.col("child").alias("node"), F.col("parent").alias("neighbour")),
        F.struct(F.col("parent").alias("node"), F.col("child").alias("neighbour")),
    )
    return _with_min_neighbour(edges.select(F.inline(bidirectional_edges))).select(
        F.when(F.col("neighbour") > F.col("node"), F.col("neighbour")).alias("child"),
        F.least("node", "least").alias("parent"),
        (F.col("least") < F.least("node", "neighbour")).alias("unsettled"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = _with_min_neighbour(
        edges.select(F.col("child").alias("node"), F.col("parent").alias("neighbour"))
    )
    child = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return neighbours.select(
        child.alias("child"), F.col("least").alias("parent")
    ).distinct()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for an edge list of two integer columns; the root is the component's minimum node.

    Root nodes are omitted. The edge count never grows, and the iteration count grows with the logarithm of the
    component size. Each step is checkpointed, so losing an executor only recomputes the current step.
    """
    pairs = input_edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edges = pairs.select(
        F.greatest("one", "other").alias("child"),
        F.least("one", "other").alias("parent"),
    ).distinct()
    while True:
        metrics = Observation()
        star_df = _large_star(checkpoint_dataframe(edges)).observe(
            metrics, F.count_if("unsettled").alias("unsettled")
        )
        edges = checkpoint_dataframe(
            star_df.filter(F.col("child").isNotNull()).select("child", "parent")
        )
        if edges.isEmpty() or not metrics.get["unsettled"]:
            return edges.toDF("node", "root")
        edges = _small_star(edges)
