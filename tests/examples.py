"""Small synthetic inputs and their expected reports, which can be verified by hand."""

from pathlib import Path

from starsift.plans.reports.rating_jobs import RatingFiles
from tests.files import write_lines

MOVIES = [
    "10, Old Name (2001), Drama",
    "10, Alpha (2001), Drama|Comedy|",
    "11, Alpha (2001), Drama",
    "12, Beta, Part Two (2003), War",
    "13, Gamma (2004)",
    "14, Unrated (2005), Horror",
    "15",
]
USERS = [
    "1, M, 18, 4, 01234",
    "2, f, 35, 7, 20000",
    "3, X, 50, 7, 30000",
    "4, M, 51, 9, 40000",
]
FIRST_RATINGS = [
    "1, 10, 4.0, 100",
    "2, 10, 4.5, 101",
    "4, 11, 4.0, 102",
    "3, 12, 5.0, 103",
]
SECOND_RATINGS = [
    "9, 11, 4.5, 104",
    "1, 10, 4.0, 100",
    "2, 13, 4.0",
    "4, 13, 4.5, 106",
    "1, 99, 1.0, 107",
    "1, 010, 1.0, 108",
    "1,10,1.0,109",
]

EXPECTED_RATING_REPORTS = {
    "movie_rating_report": [
        "Alpha (2001)\tAverage rating: 4.2 (Total ratings: 5)",
        "Beta\tAverage rating: 5.0 (Total ratings: 1)",
        "Gamma (2004)\tAverage rating: 4.3 (Total ratings: 2)",
        "Alpha (2001) is the highest rated movie with an average rating of 4.2 "
        "among movies with at least 5 ratings.\t",
    ],
    "genre_rating_report": [
        "Comedy\tAvg: 4.17, Count: 3",
        "Drama\tAvg: 4.20, Count: 5",
        "Part Two (2003), War\tAvg: 5.00, Count: 1",
    ],
    "gender_rating_report": [
        "Alpha (2001)\tMale: 4.00, Female: 4.50",
        "Beta\tMale: 0.00, Female: 0.00",
        "Gamma (2004)\tMale: 4.50, Female: 4.00",
    ],
    "age_group_rating_report": [
        "Alpha (2001)\t0-18: 4.00  18-35: 4.50  35-50: NA  50+: 4.00",
        "Beta\t0-18: NA  18-35: NA  35-50: 5.00  50+: NA",
        "Gamma (2004)\t0-18: NA  18-35: 4.00  35-50: NA  50+: 4.50",
    ],
}

REVIEWS = [
    "1;Phòng SẠCH, phòng đẹp và rộng!;GENERAL;ROOMS;positive",
    "2;wi-fi 5* rất yếu;QUALITY;FACILITIES;negative",
    "x;giá tốt;PRICES;HOTEL;positive",
    "4;;GENERAL;HOTEL;neutral",
    "5;123 !!!;GENERAL;ROOMS;negative",
    "6;hôm nay ồn;GENERAL;ROOMS;Negative",
    "",
]
STOPWORDS = ["và", "rất", "rất", "hôm nay"]

# Assumes a word frequency threshold of 1 and top-2 rankings.
EXPECTED_REVIEW_REPORTS = {
    "frequent_words": ["phòng\t2"],
    "category_count": ["GENERAL\t4", "QUALITY\t1", "PRICES\t0"],
    "aspect_count": ["ROOMS\t3", "FACILITIES\t1", "HOTEL\t1"],
    "negative_by_aspect": ["FACILITIES\t3"],
    "positive_by_aspect": ["ROOMS\t5", "HOTEL\t2"],
    "positive_words": [
        "GENERAL\tphòng\t2",
        "GENERAL\trộng\t1",
        "PRICES\tgiá\t1",
        "PRICES\ttốt\t1",
    ],
    "negative_words": ["QUALITY\tfi\t1", "QUALITY\twi\t1"],
    "top5_words": [
        "GENERAL\tphòng\t2",
        "GENERAL\thôm\t1",
        "PRICES\tgiá\t1",
        "PRICES\ttốt\t1",
        "QUALITY\tfi\t1",
        "QUALITY\twi\t1",
    ],
}


def write_rating_files(data_dir: Path, more_ratings=(), more_users=()) -> RatingFiles:
    """Write the rating, movie and user files."""
    return RatingFiles(
        [
            write_lines(data_dir / "spring.txt", FIRST_RATINGS),
            write_lines(data_dir / "autumn.txt", [*SECOND_RATINGS, *more_ratings]),
        ],
        write_lines(data_dir / "catalog.txt", MOVIES),
        write_lines(data_dir / "people.txt", [*USERS, *more_users]),
    )


def write_review_files(data_dir: Path) -> tuple[str, str]:
    """Write the review file and the stopword list."""
    return write_lines(data_dir / "texts.csv", REVIEWS), write_lines(
        data_dir / "skip.txt", STOPWORDS
    )
