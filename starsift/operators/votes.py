"""Each user's best unrated movies, by the votes that their movies cast for other movies.

The votes are many times the ratings, so they are never shuffled. Users are dealt out to blocks, a
movie's list goes once to each block that has the movie, and only the winners leave the task. Just
the votes of a user who is too active for one block are joined and grouped.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import append_item
from starsift.functions.vectors import segmented_argmax, get_run_indices, spans
from starsift.operators.blocks import Blocks
from starsift.operators.cooccurrence import Values
from starsift.operators.lookup import lookup
from starsift.operators.ranking import top_per_group
from starsift.operators.skew import HotKeys
from starsift.sources.workspace import materialize

_MAX_VOTES_PER_CHUNK = 100_000
_TOP_CANDIDATE_COLUMNS = {
    "user_id": "bigint",
    "rank_no": "int",
    "movie_id": "bigint",
    "score": "double",
    "because_movie_id": "bigint",
}


class CandidateStats(NamedTuple):
    """What is known of candidates: as arrays inside a task, and as columns outside."""

    base: Values
    vote_sum: Values
    n_rated: Values


ScoreFunction = Callable[[CandidateStats], Values]


def rank_candidates_by_votes(
    rows: DataFrame, lists: DataFrame, k: int, score: ScoreFunction, decimals: int
) -> DataFrame:
    """`(user_id, rank_no, movie_id, score, because_movie_id)` for each user's `k` best candidates.

    `rows` are `(user_id, movie_id, is_voting, base)`. A null `base` marks a rated movie, which is
    ruled out; any other makes the movie a candidate even without a vote. `lists` has for a
    `movie_id` its `votes`, an array of `(partner, base, vote)`.

    `score` must be plain arithmetic, and is rounded to `decimals`. `because_movie_id` cast the
    heaviest vote. Ties go to the smaller movie.
    """
    hot_users = HotKeys(rows, "user_id")
    ordinary, heavy = hot_users.split(rows)
    schema = ", ".join(
        f"{name} {kind}" for name, kind in _TOP_CANDIDATE_COLUMNS.items()
    )
    with Blocks(ordinary, "user_id", "movie_id") as blocks:
        winners = blocks.apply(
            lists, partial(_count_votes_in_block, k, score, decimals), schema
        )
        if hot_users:
            winners = winners.union(
                _count_votes_with_joins(k, score, decimals, heavy, lists)
            )
        return materialize(winners)


def _count_votes_with_joins(
    k: int, score: ScoreFunction, decimals: int, rows: DataFrame, lists: DataFrame
) -> DataFrame:
    """Every row also casts an empty vote for its own movie, which brings its `base` along."""
    is_rated = F.col("base").isNull()
    sizes = materialize(
        rows.groupBy("user_id").agg(F.count_if(is_rated).alias("n_rated"))
    )
    own = F.struct(F.col("movie_id").alias("partner"), "base", F.lit(0.0).alias("vote"))
    votes = append_item(F.when(F.col("is_voting"), F.col("votes")), own)
    tally = CandidateStats(F.max("base"), F.sum("vote"), F.max("n_rated"))
    candidates = (
        lookup(
            lookup(rows, sizes, "user_id"),
            lists,
            "movie_id",
            how="left",
            skew_like=rows,
        )
        .select("user_id", "movie_id", "n_rated", F.inline(votes))
        .groupBy("user_id", "partner")
        .agg(
            F.round(score(tally), decimals).alias("score"),
            F.min_by("movie_id", F.struct(-F.col("vote"), "movie_id")).alias(
                "because_movie_id"
            ),
            F.bool_or(is_rated).alias("is_rated"),
        )
        .filter(~F.col("is_rated"))
    )
    best = top_per_group(candidates, ["user_id"], [F.desc("score"), "partner"], k)
    return best.withColumnRenamed("partner", "movie_id").select(*_TOP_CANDIDATE_COLUMNS)


def _count_votes_in_block(
    k: int, score: ScoreFunction, decimals: int, rows: pa.Table, lists: pa.Table
) -> pa.Table:
    """As `_count_by_joins`, for a bounded number of whole users at a time."""
    rows = rows.sort_by([("user_id", "ascending"), ("movie_id", "ascending")])
    user_ids, movie_ids = (
        rows[name].cast("int64").to_numpy() for name in ("user_id", "movie_id")
    )
    user_ids, firsts, users = np.unique(
        user_ids, return_index=True, return_inverse=True
    )
    own_bases = rows["base"].fill_null(np.inf).to_numpy()
    n_rated = np.bincount(users, np.isinf(own_bases))

    listed = pc.list_flatten(lists["votes"])
    own = {"partner": movie_ids, "base": own_bases, "vote": np.zeros(len(rows))}
    partners, bases, votes = (
        np.concatenate([pc.struct_field(listed, name).to_numpy(), own[name]])
        for name in own
    )
    partner_ids, partners = np.unique(partners, return_inverse=True)
    # An empty list at the end stands for the movies that have none.
    bounds = np.r_[0, pc.list_value_length(lists["votes"]).to_numpy(), 0].cumsum()
    places = (
        pc.index_in(rows["movie_id"], lists["movie_id"])
        .fill_null(len(lists))
        .to_numpy()
    )
    starts = bounds[places]
    ends = bounds[places + rows["is_voting"].to_numpy()]

    def winners(turn: np.ndarray) -> pa.Table:
        voters, cast = spans(turn, starts[turn], ends[turn])
        voters = np.r_[voters, turn]
        cast = np.r_[cast, turn + len(listed)]
        cells = users[voters] * len(partner_ids) + partners[cast]
        order = np.argsort(cells, kind="stable")
        voters, cast = voters[order], cast[order]
        heads = np.flatnonzero(np.diff(cells[order], prepend=-1))
        base = np.maximum.reduceat(bases[cast], heads)
        total = np.add.reduceat(votes[cast], heads)
        is_open = np.isfinite(base)
        heaviest = segmented_argmax(votes[cast], heads)[is_open]
        user = users[voters[heaviest]]
        scores = score(
            CandidateStats(base[is_open], total[is_open], n_rated[user])
        ).round(decimals)
        ranks = (np.arange(len(user)) - np.searchsorted(user, user) + 1).astype(
            np.int32
        )
        best = np.lexsort((-scores, user))[ranks <= k]
        chosen = partner_ids[partners[cast[heaviest[best]]]]
        because = movie_ids[voters[heaviest[best]]]
        columns = [
            user_ids[user[best]],
            ranks[ranks <= k],
            chosen,
            scores[best],
            because,
        ]
        return pa.table(columns, names=list(_TOP_CANDIDATE_COLUMNS))

    turns = (ends - starts + 1).cumsum()[firsts][users] // _MAX_VOTES_PER_CHUNK
    return pa.concat_tables(map(winners, get_run_indices(turns)))
