"""User segmentation by k-means on the genre distribution of each user's rated movies."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators.catalog import get_movie_genres
from starsift.operators.lookup import lookup
from starsift.operators.ranking import number_rows
from starsift.operators.skew import HotKeys
from starsift.operators.totals import is_valid_rating
from starsift.sources.tables import write_table
from starsift.sources.workspace import materialize, scratch_path


def taste_segments(
    ratings: DataFrame,
    movies: DataFrame,
    folder: str,
    n_segments: int = 6,
    min_movies: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return each user's `segment_no` and squared distance to its centroid (the mean profile).

    Writes `(segment_no, n_users, genre, share)` for each centroid's genres to `folder/segments`.
    Profiles are sparse, so the catalog may have any number of genres.
    """
    profiles = materialize(
        _build_genre_profiles(ratings, get_movie_genres(movies), min_movies)
    )
    user_vectors = _vectorize_profiles(profiles)
    if profiles.isEmpty():
        assignments = user_vectors.withColumn("segment_no", F.lit(0))
    else:
        k_means = KMeans(
            k=n_segments, seed=seed, initSteps=5, tol=1e-3, predictionCol="segment_no"
        )
        assignments = k_means.fit(user_vectors).transform(user_vectors)
    assignments = materialize(assignments.drop("features"))

    genre_shares = assignments.select(
        "user_id", "n_movies", "segment_no", F.inline("profile")
    )
    segment_sizes = assignments.groupBy("segment_no").agg(F.count("*").alias("n_users"))
    share_sums = genre_shares.groupBy("segment_no", "genre").agg(
        F.sum("share").alias("total")
    )
    mean_share = (F.col("total") / F.col("n_users")).alias("share")
    segments = share_sums.join(F.broadcast(segment_sizes), "segment_no").select(
        "segment_no", "n_users", "genre", mean_share
    )
    centroids = write_table(segments, f"{folder}/segments").withColumnRenamed(
        "share", "mean"
    )

    # Genres missing from a profile contribute their squared mean, so start from the centroid's
    # squared norm and correct it for the genres that are present.
    squared_norms = centroids.groupBy("segment_no").agg(
        F.sum(F.pow("mean", 2)).alias("square")
    )
    correction = F.sum(
        F.pow(F.col("share") - F.col("mean"), 2) - F.pow("mean", 2)
    ).alias("own")
    squared_distance = F.greatest(F.col("square") + F.col("own"), F.lit(0.0)).alias(
        "squared_distance"
    )
    return (
        lookup(genre_shares, centroids, "segment_no", "genre")
        .groupBy("user_id", "n_movies", "segment_no")
        .agg(correction)
        .join(F.broadcast(squared_norms), "segment_no")
        .select("user_id", "n_movies", "segment_no", squared_distance)
    )


def _build_genre_profiles(
    ratings: DataFrame, catalog: DataFrame, min_movies: int
) -> DataFrame:
    """Return `(user_id, n_movies, genre, share)`, normalizing a user's genre counts to sum to 1."""
    links = ratings.filter(is_valid_rating("user_id", "movie_id")).select(
        "user_id", "movie_id"
    )
    links_with_genres = lookup(links, materialize(catalog), "movie_id")
    users = HotKeys(links, "user_id").per_key(links_with_genres, _count_genres)
    genre_counts = users.filter(F.col("n_movies") >= min_movies).select(
        "*", F.inline("counts")
    )
    return genre_counts.select(
        "user_id", "n_movies", "genre", (F.col("n") / F.col("n_all")).alias("share")
    )


def _vectorize_profiles(profiles: DataFrame) -> DataFrame:
    """Return each user's `profile` array of `(genre, share)` and its sparse vector `features`.

    No built-in SQL function creates a sparse vector, so its underlying struct is written to
    Parquet and read back as `VectorUDT`.
    """
    spark = profiles.sparkSession
    genres = materialize(
        number_rows(profiles.select("genre").distinct(), ["genre"], "number")
    )
    entry = F.struct((F.col("number") - 1).cast("int").alias("index"), "genre", "share")
    by_user = lookup(profiles, genres, "genre").groupBy("user_id", "n_movies")
    vector_fields = {
        "type": F.lit(0).cast("tinyint"),
        "size": F.lit(genres.count()),
        "indices": F.col("entries.index"),
        "values": F.col("entries.share"),
    }
    user_vectors = by_user.agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    ).select(
        "user_id",
        "n_movies",
        F.transform("entries", lambda x: x.dropFields("index")).alias("profile"),
        F.struct(*(value.alias(name) for name, value in vector_fields.items())).alias(
            "features"
        ),
    )
    user_vectors.write.parquet(path := scratch_path(spark, "vectors"))
    schema = StructType(user_vectors.schema.fields[:-1]).add("features", VectorUDT())
    return spark.read.schema(schema).parquet(path)


def _count_genres(links: DataFrame) -> DataFrame:
    return (
        links.distinct()
        .select("user_id", F.posexplode("genres").alias("position", "genre"))
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("position") == 0).alias("n_listed_first"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("n_listed_first").alias("n_movies"),
            F.sum("n").alias("n_all"),
            F.collect_list(F.struct("genre", "n")).alias("counts"),
        )
    )
