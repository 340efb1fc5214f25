"""Time gaps between each user's consecutive ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.audience import UNKNOWN
from starsift.operators.lookup import lookup
from starsift.operators.sequences import OrderedGroups
from starsift.operators.totals import is_valid_timed_rating
from starsift.operators.users import get_user_segments

_QUANTILES = {"p50_gap": 0.5, "p90_gap": 0.9, "p99_gap": 0.99}


def estimate_gap_quantiles(
    ratings: DataFrame, users: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return the exact gap count and approximate quantiles (within `rank_error`) per age band.

    A gap is the number of seconds between a user's consecutive distinct rating timestamps.
    """
    rating_times = ratings.filter(is_valid_timed_rating("user_id")).select(
        "user_id", "ts"
    )
    gaps = (
        OrderedGroups.by_integer(rating_times, ["user_id"], "ts")
        .max_before(rating_times, previous_ts=F.col("ts"))
        .dropna()
        .distinct()
        .select("user_id", (F.col("ts") - F.col("previous_ts")).alias("gap"))
    )
    age_bands = get_user_segments(users).select("user_id", "age_band")
    quantiles = F.percentile_approx(
        "gap", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        lookup(gaps, age_bands, "user_id", how="left", skew_like=rating_times)
        .fillna({"age_band": UNKNOWN})
        .groupBy("age_band")
        .agg(
            F.count("*").alias("n_gaps"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
