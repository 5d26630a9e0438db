"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.skew import join_summary
from feedgauge.llm.workspace import Materializer

EDGES_PER_TASK = 250_000


def connected_components(pairs_df: DataFrame, store: Materializer) -> DataFrame:
    """Return the `id` of each non-root node and its `root`, the minimum id in its component.

    `pairs_df` is an edge list with two integer columns. The number of iterations is logarithmic in
    practice, even for long chains. A node's neighbours are only aggregated or joined, never
    collected into a list.
    """
    oriented_df = (
        pairs_df.toDF("a", "b")
        .filter("a != b")
        .select(F.greatest("a", "b"), F.least("a", "b"))
    )
    edges_df = store(oriented_df.toDF("id", "root"))
    while True:
        num_edges, num_unconverged = _convergence_counts(edges_df)
        if not num_unconverged:
            return edges_df
        # Neither step adds edges, so this count is also an upper bound for the next iteration.
        edges_df = store(
            _small_star(_large_star(edges_df)).coalesce(num_edges // EDGES_PER_TASK + 1)
        )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("id").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("id", "root")
    joined_df = join_summary(edges_df, min_neighbours_df, "root", "left")
    return joined_df.select("id", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_id = F.when(F.col("root") == F.col("lowest"), F.col("id")).otherwise(
        F.col("root")
    )
    joined_df = join_summary(edges_df, _min_neighbours(edges_df), "id")
    return joined_df.select(
        source_id.alias("id"), F.col("lowest").alias("root")
    ).distinct()


def _convergence_counts(edges_df: DataFrame) -> tuple[int, int]:
    """Count the edges and the unconverged nodes (those with a smaller neighbour and degree > 1)."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "id")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.agg(
        F.sum("points"), F.count_if(F.expr("points > 0 AND edges > 1"))
    ).first()
