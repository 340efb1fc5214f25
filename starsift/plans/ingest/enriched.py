"""The base table for ad hoc rating reports: every rating with its movie and user attributes."""

from pyspark.sql import DataFrame

from starsift.operators.lookup import get_latest_values, lookup
from starsift.operators.users import get_user_segments
from starsift.sources.tables import SCHEMAS
from starsift.sources.versioned import PartitionedTable

_SCHEMA = (
    f"{SCHEMAS['ratings']}, title string, genres string, gender string, age_band string"
)


def enrich_ratings(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Left join user and movie attributes onto `ratings`, keeping exactly one row per rating."""
    # Join users first to avoid shuffling titles along with the ratings.
    with_users = lookup(ratings, get_user_segments(users), "user_id", how="left")
    catalog = get_latest_values(movies, "movie_id", "title", "genres")
    return lookup(with_users, catalog, "movie_id", how="left", skew_like=ratings)


def store_enriched_ratings(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, folder: str
) -> DataFrame:
    """Overwrite only the batch partitions present in `ratings` and return the full table."""
    table = PartitionedTable(ratings.sparkSession, folder, _SCHEMA, "batch_no")
    table.commit(enrich_ratings(ratings, movies, users))
    return table.read()
