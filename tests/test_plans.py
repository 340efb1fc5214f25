"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from starsift.operators.lookup import RepeatedLookup
from starsift.plans.graph import scores
from starsift.plans.reports.reviews import extract_labelled_tokens
from starsift.plans.reviews.search import build_index, search_index
from starsift.registry import discover_queries
from starsift.sources.tables import read_table, read_tables

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def list_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_ratings_are_pruned_filtered_and_aggregated_before_join(
    cluster_like, small_dir, plan_of
):
    plan = plan_of(QUERIES["movie_rating_stats"](cluster_like, small_dir))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "LessThan(rating,Infinity)" in plan
    assert list_plan_operators(plan)[:5] == [
        "Scan",
        "Filter",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_users_table_is_broadcast_only_when_small(
    spark, cluster_like, awkward_dir, plan_of
):
    broadcast_plan = plan_of(QUERIES["join_star"](spark, awkward_dir))
    assert "SortMergeJoin" not in broadcast_plan
    salted_plan = plan_of(QUERIES["join_star"](cluster_like, awkward_dir))
    assert len(re.findall(r"Left keys \[2\]: \[\w+#\d+L, _salt", salted_plan)) == 2


def test_tokenization_runs_once_without_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        extract_labelled_tokens(*read_tables(spark, small_dir, "reviews", "stopwords"))
    )
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_each_line_is_split_once(spark, small_dir, plan_of):
    assert (
        plan_of(QUERIES["top_rated_movie"](spark, small_dir)).count("split(raw_line")
        == 2
    )


def test_top_k_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["top_k_per_group"](spark, small_dir))
    assert list_plan_operators(plan).count("WindowGroupLimit") == 2
    assert "TakeOrderedAndProject" in plan_of(QUERIES["agg_argmax"](spark, small_dir))


@pytest.mark.parametrize("name", ["rating_sessions", "rating_vs_running_mean"])
def test_non_skewed_keys_are_shuffled_once(spark, small_dir, plan_of, name):
    assert (
        list_plan_operators(plan_of(QUERIES[name](spark, small_dir))).count("Exchange")
        == 1
    )


def test_repeated_lookup_does_not_reshuffle_fact_table(
    cluster_like, awkward_dir, plan_of
):
    with RepeatedLookup(
        read_table(cluster_like, awkward_dir, "ratings"), "movie_id"
    ) as by_movie:
        by_movie.join(cluster_like.range(20).toDF("movie_id")).count()
        plan = plan_of(by_movie.join(cluster_like.range(50).toDF("movie_id")))
    assert "InMemoryTableScan" in plan
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_pagerank_shuffles_only_scores_and_sums(spark, small_dir, monkeypatch):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def capture_first_step_plan(step, initial_df, *_):
        next_df = step(initial_df.select("movie_id", "value"))
        plans.append(next_df._jdf.queryExecution().executedPlan().toString())
        return initial_df.select("movie_id", "value")

    monkeypatch.setattr(scores, "fixed_point", capture_first_step_plan)
    scores.compute_preference_pagerank(read_table(session, small_dir, "ratings"))
    cogroup_input_match = re.search(
        r"CoGroupsInArrow(.*?)InMemoryTableScan [^\n]*n_lower", plans[0], re.S
    )
    assert not re.search("Exchange|Sort", cogroup_input_match[1])
    assert "Window" not in plans[0]


def test_search_reads_only_query_terms_from_index(spark, small_dir, tmp_path, plan_of):
    index_path = str(tmp_path / "index")
    build_index(*read_tables(spark, small_dir, "reviews", "stopwords"), index_path)
    plan = plan_of(search_index(spark, index_path, ["Mlek"]))
    assert "reviews.parquet" not in plan
    assert re.search(r"PartitionFilters: \[.*shard#\d+ = \d+", plan)
    assert "EqualTo(word,mlek)" in plan
