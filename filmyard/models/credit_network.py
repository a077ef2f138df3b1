"""PageRank on the bipartite graph of films and the people credited on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from filmyard.operators.bipartite import resident_edges
from filmyard.workspace import materialize, materialize_iteration

DAMPING_FACTOR = 0.85


def rank_people(credits: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``n_films`` and the PageRank ``score`` per ``person``, initialising all nodes to 1.

    The graph is bipartite, so scores alternate between films and people. The final person scores
    depend on only one side in each earlier iteration, and only that side is computed.
    """
    edges = materialize(credits.select("imdb_id", "person").distinct(), "credit-edges")
    other_side = {"person": "imdb_id", "imdb_id": "person"}
    degree = count("*").alias("degree")
    score = ((1 - DAMPING_FACTOR) + DAMPING_FACTOR * F.sum("share")).alias("score")

    side = "imdb_id" if iterations % 2 else "person"
    checkpoint = nodes = edges.groupBy(side).agg(degree, lit(1.0).alias("score"))
    with resident_edges(edges, many="person", few="imdb_id") as join_edges:
        for _ in range(iterations):
            contributions = nodes.select(
                side, (col("score") / col("degree")).alias("share")
            )
            edge_contributions = join_edges[side](contributions)
            side = other_side[side]
            nodes = edge_contributions.groupBy(side).agg(degree, score)
            if side == "person":
                checkpoint = nodes = materialize_iteration(nodes, "scores", checkpoint)
    return nodes.withColumnRenamed("degree", "n_films")
