"""Restore accents in reviews using naive Bayes over each token's unaccented neighbours."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import evaluate_once
from starsift.functions.text import composed, tokens, without_accents
from starsift.functions.vectors import segmented_argmax, get_run_indices, spans
from starsift.operators.lookup import get_latest_non_null, lookup
from starsift.plans.models.holdout import is_held_out
from starsift.sources.folders import publishing
from starsift.sources.tables import write_table
from starsift.sources.workspace import materialize

# Context offset -> prior strength: the occurrences needed to outweigh a spelling's prior share.
_CONTEXT_PRIORS = {-2: 10, -1: 2, 1: 2, 2: 10}
_TOKEN_KEYS = ["id", "token_no"]
_RESTORED_COLUMNS = [
    *_TOKEN_KEYS,
    "is_bare",
    "word",
    "plain_form",
    "restored_word",
    "usual_word",
]
# Tokens and gains are hashed into buckets of about this many rows, with a few buckets per task.
_PART_ROWS, _PARTS_PER_TASK = 200_000, 2
_MAX_SCORES_PER_CHUNK = 1_000_000


def extract_token_features(reviews: DataFrame) -> DataFrame:
    """Return `(id, token_no, is_bare, word, plain_form, contexts)` for each review's latest text."""
    normalized_text = evaluate_once(
        F.array_join(tokens(composed(F.lower("review"))), " ")
    ).alias("text")
    texts = (
        get_latest_non_null(reviews, "id", "review")
        .select("id", normalized_text)
        .filter(F.col("text") != "")
    )
    tokenized = materialize(texts.withColumn("plain", without_accents("text"))).select(
        "id",
        (F.col("text") == F.col("plain")).alias("is_bare"),
        F.split("text", " ").alias("word"),
        F.split("plain", " ").alias("plain_form"),
    )
    max_offset = max(map(abs, _CONTEXT_PRIORS))
    padding = F.array_repeat(F.lit(" "), max_offset)
    padded = F.concat(padding, "plain_form", padding)
    shifted = (
        F.slice(padded, 1 + max_offset + offset, F.size("word")).alias(str(offset))
        for offset in _CONTEXT_PRIORS
    )
    exploded_tokens = F.posexplode(F.arrays_zip("word", "plain_form", *shifted)).alias(
        "position", "token"
    )
    contexts = (
        F.struct(
            F.lit(offset).alias("offset"),
            F.col("token")[str(offset)].alias("neighbour"),
        )
        for offset in _CONTEXT_PRIORS
    )
    return tokenized.select("id", "is_bare", exploded_tokens).select(
        "id",
        (F.col("position") + 1).alias("token_no"),
        "is_bare",
        "token.word",
        "token.plain_form",
        F.array(*contexts).alias("contexts"),
    )


def fit_restoration(features: DataFrame, model_dir: str) -> None:
    """Train on `extract_token_features` output and save to the new directory `model_dir`.

    The model stores each spelling's share of its unaccented form and, for ambiguous forms, the
    gain that each context adds to the log of that share.
    """
    counts = features.groupBy("plain_form", F.col("word").alias("spelling")).count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("plain_form"))
    spellings = materialize(
        counts.select("plain_form", "spelling", share.alias("share"))
    )
    occurrences = features.select(
        "plain_form", F.col("word").alias("spelling"), F.inline("contexts")
    )
    context_counts = materialize(occurrences.groupBy(*occurrences.columns).count())
    ambiguous_counts = lookup(
        context_counts, spellings.filter(F.col("share") < 1), "plain_form", "spelling"
    )
    prior = F.create_map(*(F.lit(n) for pair in _CONTEXT_PRIORS.items() for n in pair))
    gain = F.log1p(F.col("count") / prior[F.col("offset")] / F.col("share")).alias(
        "gain"
    )
    with publishing(features.sparkSession, model_dir) as staging_dir:
        spellings.write.parquet(f"{staging_dir}/spellings")
        ambiguous_counts.select(*occurrences.columns, gain).write.parquet(
            f"{staging_dir}/contexts"
        )


def restore_token_accents(features: DataFrame, model_dir: str) -> DataFrame:
    """Replace `contexts` with `restored_word` and `usual_word`, a baseline that ignores context.

    Each token is shuffled once to co-locate it with the gains for its unaccented form, and all its
    candidate spellings are scored there. Forms too frequent for one bucket are salted across
    several, with their gains replicated to each.
    """
    spark = features.sparkSession
    spellings = spark.read.parquet(f"{model_dir}/spellings")
    log_priors = (
        spellings.filter(F.col("share") < 1)
        .withColumn("gain", F.log("share"))
        .drop("share")
    )
    gains = spark.read.parquet(f"{model_dir}/contexts").unionByName(
        log_priors, allowMissingColumns=True
    )
    # Scale the gains to integers so that scores do not depend on summation order.
    gains = gains.withColumn(
        "gain", (F.col("gain").cast("decimal(18, 9)") * 10**9).cast("long")
    )

    most_frequent = F.min_by("spelling", F.struct(-F.col("share"), "spelling")).alias(
        "usual_word"
    )
    forms = features.groupBy("plain_form").count().join(spellings, "plain_form", "left")
    baseline = forms.groupBy("plain_form", "count").agg(most_frequent)
    baseline = baseline.withColumn(
        "usual_word", F.coalesce("usual_word", composed("plain_form"))
    )
    baseline = materialize(baseline)
    n_rows = baseline.agg(F.zeroifnull(F.sum("count"))).first()[0] + gains.count()
    n_buckets = 1 + n_rows // _PART_ROWS
    n_salts = F.ceil(F.col("count") / _PART_ROWS)
    n_tasks = max(
        math.ceil(n_buckets / _PARTS_PER_TASK), spark.sparkContext.defaultParallelism
    )

    def group_by_salted_bucket(df: DataFrame, salt: Column) -> GroupedData:
        bucket = F.pmod(F.hash("plain_form") + F.col("salt"), F.lit(n_buckets))
        bucketed = (
            df.withColumn("salt", salt).withColumn("part", bucket).drop("count", "salt")
        )
        return bucketed.repartition(n_tasks, "part").groupBy("part")

    neighbours = {
        str(offset): F.col("contexts")[i]["neighbour"]
        for i, offset in enumerate(_CONTEXT_PRIORS)
    }
    input_tokens = lookup(
        features.withColumns(neighbours).drop("contexts"), baseline, "plain_form"
    )
    matched_gains = lookup(gains, baseline.drop("usual_word"), "plain_form")
    cogrouped = group_by_salted_bucket(
        input_tokens, F.pmod(F.xxhash64(*_TOKEN_KEYS), n_salts)
    ).cogroup(
        group_by_salted_bucket(
            matched_gains, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
    )
    output_template = input_tokens.withColumn(
        "restored_word", F.col("usual_word")
    ).select(*_RESTORED_COLUMNS)
    return cogrouped.applyInArrow(
        _select_best_spellings, ", ".join(map(" ".join, output_template.dtypes))
    )


def _select_best_spellings(asked: pa.Table, gains: pa.Table) -> pa.Table:
    """Select each token's spelling by highest total gain; ties go to the first in sort order."""
    candidates = gains.filter(pc.is_null(gains["offset"]))
    candidates = candidates.sort_by(
        [("plain_form", "ascending"), ("spelling", "ascending")]
    )
    forms = candidates["plain_form"].unique()
    neighbours = gains["neighbour"].unique()
    log_priors = candidates["gain"].to_numpy()
    candidate_forms = _lookup_indices(candidates["plain_form"], forms)
    token_forms = _lookup_indices(asked["plain_form"], forms)
    starts, ends = (
        np.searchsorted(candidate_forms, token_forms, side)
        for side in ("left", "right")
    )

    contexts = []
    for offset in _CONTEXT_PRIORS:
        offset_gains = gains.filter(pc.equal(gains["offset"], offset))
        flat_indices = _lookup_indices(offset_gains["neighbour"], neighbours) * len(
            candidates
        )
        flat_indices += _lookup_indices(
            offset_gains["spelling"], candidates["spelling"]
        )
        order, row_starts = np.argsort(flat_indices), _lookup_indices(
            asked[str(offset)], neighbours
        ) * len(candidates)
        contexts.append(
            (row_starts, flat_indices[order], offset_gains["gain"].to_numpy()[order])
        )

    best_indices = np.full(len(asked), -1)
    ambiguous_indices = np.flatnonzero(starts < ends)
    for chunk in get_run_indices(
        (ends - starts)[ambiguous_indices].cumsum() // _MAX_SCORES_PER_CHUNK
    ):
        token_indices = ambiguous_indices[chunk]
        lower, upper = starts[token_indices], ends[token_indices]
        segment_starts, (_, candidate_indices) = (upper - lower).cumsum() - (
            upper - lower
        ), spans(token_indices, lower, upper)
        scores = log_priors[candidate_indices]
        for row_starts, flat_indices, context_gains in contexts:
            match_bounds = (
                np.searchsorted(flat_indices, row_starts[token_indices] + bound)
                for bound in (lower, upper)
            )
            shifts, match_indices = spans(
                segment_starts - lower - row_starts[token_indices], *match_bounds
            )
            scores[flat_indices[match_indices] + shifts] += context_gains[match_indices]
        best_indices[token_indices] = candidate_indices[
            segmented_argmax(scores, segment_starts)
        ]
    best_spellings = candidates["spelling"].take(
        pa.array(best_indices, mask=best_indices < 0)
    )
    restored = pc.coalesce(best_spellings, asked["usual_word"])
    return asked.append_column("restored_word", restored).select(_RESTORED_COLUMNS)


def _lookup_indices(
    values: pa.ChunkedArray, vocabulary: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return each value's index in `vocabulary`, or `len(vocabulary)` if it is missing."""
    return (
        pc.index_in(values, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.int64)
    )


def evaluate_restoration(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Restore accents in unaccented reviews and in a held-out fifth of the accented ones.

    Writes `model`, `tokens` and `metrics` (error counts with and without context).
    """
    features = materialize(extract_token_features(reviews))
    should_restore = F.col("is_bare") | is_held_out(5, "id")
    fit_restoration(features.filter(~should_restore), f"{output_dir}/model")
    restored = write_table(
        restore_token_accents(features.filter(should_restore), f"{output_dir}/model"),
        f"{output_dir}/tokens",
    )
    metrics = restored.filter(~F.col("is_bare")).agg(
        F.count("*").alias("n_held_out"),
        F.count_if(F.col("restored_word") != F.col("word")).alias("model_errors"),
        F.count_if(F.col("usual_word") != F.col("word")).alias("baseline_errors"),
    )
    write_table(metrics, f"{output_dir}/metrics")
    return restored.drop("usual_word")
