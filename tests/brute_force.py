"""Load test tables as plain Python values for checks that cannot be expressed in SQL."""

import re

import numpy as np

from tests.comparing import select


def load_mean_ratings(data_dir: str) -> dict[tuple[int, int], float]:
    """Return the mean of the finite ratings for each `(user_id, movie_id)` pair."""
    sql = """SELECT user_id, movie_id, avg(rating) FROM ratings
        WHERE isfinite(rating) AND user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL"""
    return {(user, movie): rating for user, movie, rating in select(data_dir, sql)}


def build_rating_matrix(data_dir: str) -> tuple[list[int], list[int], np.ndarray]:
    """Return user IDs, movie IDs and the user-item matrix, with NaN for missing ratings."""
    ratings = load_mean_ratings(data_dir)
    users, movies = (sorted(set(ids)) for ids in zip(*ratings, strict=True))
    matrix = np.array(
        [[ratings.get((user, movie), np.nan) for movie in movies] for user in users]
    )
    return users, movies, matrix


def load_movie_genres(data_dir: str) -> dict[int, set[str]]:
    """Return the distinct genres for each movie."""
    sql = """SELECT movie_id, genres FROM movies
        WHERE movie_id IS NOT NULL AND genres IS NOT NULL ORDER BY line_no"""
    return {
        movie: {genre.strip(" ") for genre in genres.split("|")} - {""}
        for movie, genres in select(data_dir, sql)
    }


def load_review_tokens(data_dir: str) -> list[list[str]]:
    """Return the tokens for each review row, excluding stopwords."""
    stopwords = {word for (word,) in select(data_dir, "FROM stopwords")}
    return [
        [
            word
            for word in re.findall("[a-zÀ-ỹ]+", (text or "").lower())
            if word not in stopwords
        ]
        for (text,) in select(data_dir, "SELECT review FROM reviews")
    ]
