"""Connected components of the user-movie rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.components import connected_components
from starsift.operators.lookup import lookup
from starsift.operators.totals import is_valid_rating
from starsift.sources.workspace import materialize


def find_movie_components(ratings: DataFrame) -> DataFrame:
    """Return each rated movie's component id (the smallest movie id in it) and component size.

    Linking each user's movies to one hub movie preserves connectivity. This reduces the bipartite
    graph to a movie-only graph with at most one edge per rating.
    """
    pairs = ratings.filter(is_valid_rating("user_id", "movie_id")).select(
        "user_id", "movie_id"
    )
    hubs = materialize(pairs.groupBy("user_id").agg(F.min("movie_id").alias("node")))
    edges = (
        lookup(pairs, hubs, "user_id")
        .select("node", "movie_id")
        .toDF("source", "target")
    )
    components = connected_components(materialize(edges.distinct()))
    component_stats = (
        components.join(hubs.groupBy("node").count(), "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("component_id"),
            F.count("*").alias("n_movies"),
            F.sum("count").alias("n_users"),
        )
    )
    return lookup(components, materialize(component_stats), "component").select(
        F.col("node").alias("movie_id"), "component_id", "n_movies", "n_users"
    )
