"""Commands that load, update and query stored tables."""

from pyspark.sql import SparkSession

from starsift.cli.results import write_or_show
from starsift.plans.incremental.age_groups import AgeGroupStats
from starsift.plans.incremental.catalog import MovieCatalog
from starsift.plans.incremental.latest_ratings import LatestRatings
from starsift.plans.incremental.purge import RatingStore
from starsift.plans.incremental.title_stats import TitleStats
from starsift.plans.incremental.word_counts import WordCounts
from starsift.plans.ingest import enriched, export, loads
from starsift.plans.reviews.search import build_index, search_index
from starsift.registry import discover_queries
from starsift.sources.folders import require_path_absent
from starsift.sources.tables import read_table, read_tables
from starsift.sources.text_files import read_lines


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a named query; write its result as Parquet, or show its first rows."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"there is no query {name!r}; see the list command")
    if output:
        require_path_absent(spark, output)
    write_or_show(queries[name](spark, tables), output)


def load_ratings(spark: SparkSession, ratings: list[str], state: str) -> None:
    """Load rating files into a typed table, replacing rows previously loaded from each file."""
    _print_load_summary(loads.load_rating_files(spark, ratings, state))


def load_movies(spark: SparkSession, movies: str, state: str) -> None:
    """Load the movie file into a lookup table."""
    _print_load_summary(loads.load_movie_file(spark, movies, state))


def load_users(
    spark: SparkSession, users: str, state: str, strict: bool = False
) -> None:
    """Load the user file into a lookup table."""
    _print_load_summary(loads.load_user_file(spark, users, state, strict=strict))


def load_reviews(spark: SparkSession, reviews: str, state: str) -> None:
    """Load the review file into a typed table."""
    print(f"the table has {loads.load_review_file(spark, reviews, state).count()} rows")


def export_reviews(spark: SparkSession, tables: str, output: str) -> None:
    """Export the reviews table in the review file format."""
    export.export_reviews(read_table(spark, tables, "reviews"), output)


def enrich_ratings(spark: SparkSession, tables: str, state: str) -> None:
    """Write ratings enriched with movie and user attributes, overwriting matching batches."""
    ratings, movies, users = read_tables(spark, tables, "ratings", "movies", "users")
    enriched.store_enriched_ratings(ratings, movies, users, state)


def update_latest_ratings(
    spark: SparkSession, tables: str, state: str, output: str | None = None
) -> None:
    """Upsert new batches into the table of each user's latest ratings."""
    latest = LatestRatings(spark, state)
    _print_applied_batches(latest.catch_up(read_table(spark, tables, "ratings")))
    write_or_show(latest.current.read(), output)


def update_title_stats(
    spark: SparkSession, tables: str, state: str, output: str | None = None
) -> None:
    """Update per-title statistics with new rating batches."""
    stats = TitleStats(read_table(spark, tables, "movies"), state)
    _print_applied_batches(stats.catch_up(read_table(spark, tables, "ratings")))
    write_or_show(stats.current(), output)


def update_word_counts(
    spark: SparkSession, tables: str, state: str, output: str | None = None
) -> None:
    """Update word counts with new and edited reviews."""
    word_counts = WordCounts(read_table(spark, tables, "stopwords"), state)
    _print_applied_batches(word_counts.catch_up(read_table(spark, tables, "reviews")))
    write_or_show(word_counts.counts(), output)


def merge_movies(
    spark: SparkSession, tables: str, movies: str, state: str, output: str | None = None
) -> None:
    """Merge a movie file into the catalog, which is initialized from the movies table."""
    catalog = MovieCatalog(spark, state)
    catalog.initialize(read_table(spark, tables, "movies"))
    catalog.merge(read_lines(spark, movies))
    write_or_show(catalog.read(), output)


def restate_age_groups(
    spark: SparkSession, tables: str, users: str, state: str, output: str | None = None
) -> None:
    """Update stored ages from a user file and output the changed age band statistics."""
    stats = AgeGroupStats(*read_tables(spark, tables, "ratings", "movies"), state)
    stats.initialize(read_table(spark, tables, "users"))
    write_or_show(stats.apply(read_lines(spark, users)), output)


def purge_users(spark: SparkSession, tables: str, users: str, state: str) -> None:
    """Purge users not in a full user snapshot from the state (initialized from the tables)."""
    store = RatingStore(spark, state)
    store.initialize(*read_tables(spark, tables, "users", "ratings"))
    stale_dirs = store.purge(read_lines(spark, users))
    for number, erasure in enumerate(store.erasures(), start=1):
        print(
            f"purge {number} erased {erasure.n_users} users and {erasure.n_ratings} ratings"
        )
    for path in stale_dirs:
        print(f"to complete the erasure, remove what an earlier run left: {path}")


def index_reviews(spark: SparkSession, tables: str, output: str) -> None:
    """Build an inverted index of the stored reviews."""
    build_index(*read_tables(spark, tables, "reviews", "stopwords"), output)


def search(spark: SparkSession, index: str, terms: list[str], top: int = 20) -> None:
    """Show the top matching reviews for each search query."""
    results = search_index(spark, index, terms, top)
    results.orderBy("search_text", "rank_no").show(top * len(terms), truncate=False)


def _print_load_summary(result: loads.LoadResult) -> None:
    print(
        f"the table has {result.rows.count()} rows; {result.quarantine.count()} lines are faulty"
    )


def _print_applied_batches(batch_ids: list[int]) -> None:
    print(f"applied batches {batch_ids}" if batch_ids else "there was no new batch")
