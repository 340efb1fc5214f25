"""Tests for URL filtering against a brute-force reference that checks every rule for every URL."""

import random
import re
from fnmatch import fnmatchcase

import duckdb

from starsift.llm import queries, urls
from starsift.registry import load_sql_definition
from tests.comparing import assert_rows_equal
from tests.llm.made_up import with_conflicting_columns

RULES_SCHEMA = "rule string, verdict string"


def reference_match_url(url: str | None, rules: list[tuple[str, str]]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    matching_rules = []
    for rule, verdict in rules:
        domain, slash, prefix = rule.partition("/")
        if fnmatchcase(f".{host}", f"*.{domain}") and fnmatchcase(
            path, f"{slash}{prefix}*"
        ):
            matching_rules.append((-len(rule), verdict == "allow", rule, verdict))
    return host, path, *min(matching_rules, default=(None, "allow"))[-2:]


def test_query_returns_expected_verdicts_for_edge_case_urls(spark, corpus, tmp_path):
    cases = {
        "https://WWW.Example.com/en/1?x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "x://É.net/fr/\n://b.com/": ("É.net", "/fr/\n://b.com/", "net/fr/", "block"),
        "http://a.net\n/es/": ("a.net\n", "/es/", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    corpus("pages", [(None, url) for url in cases] * 2, folder=tmp_path)
    assert_rows_equal(
        queries.url_verdicts(spark, str(tmp_path)),
        [(None, *row) for row in cases.values()] * 2,
    )


def test_query_matches_sql_definition(spark, large_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{large_dir}/pages.parquet'")
    expected = connection.execute(load_sql_definition(queries.url_verdicts)).fetchall()
    assert_rows_equal(queries.url_verdicts(spark, large_dir), expected)


def test_indexed_rule_lookup_matches_brute_force(corpus, cluster_like):
    rng = random.Random(0)

    def generate_host_and_path(*extra_parts: str) -> str:
        parts = ["a", "ab", "b", "c-d", "e+(", *extra_parts]
        host = ".".join(rng.choices(parts, k=rng.randint(1, 3)))
        return "/".join([host, *rng.choices([*parts, ""], k=rng.randrange(3))])

    rules = [
        (generate_host_and_path("*", "a*"), rng.choice(["allow", "block"]))
        for _ in range(80)
    ]
    page_urls = [f"http://{generate_host_and_path()}" for _ in range(500)] + [
        "http://a.b/ab"
    ] * 200
    page_urls += ["", "http://a/" + "b/" * 20_000]
    input_df = with_conflicting_columns(
        corpus("pages", enumerate(page_urls), cluster_like)
    )
    rules_df = cluster_like.createDataFrame(
        [*rules, (None, "block"), ("a.b/ab", None)], RULES_SCHEMA
    )
    result_df = urls.apply_url_rules(input_df, rules_df).select(
        "host", "path", "rule", "verdict", "best"
    )
    assert_rows_equal(
        result_df, [(*reference_match_url(url, rules), "mine") for url in page_urls]
    )


def test_indexes_each_rule_by_rarest_complete_token(spark):
    expected_tokens = {
        "shop.com/en/": "shop",
        "com/ads/x": "/ads",
        "sh*.com/ads": "com",
        "*/ads": "",
    }
    rules_df = spark.createDataFrame(
        [(rule, "block") for rule in expected_tokens], RULES_SCHEMA
    )
    tokens_df = spark.createDataFrame(
        [(t,) for t in ["com", "com", "/en", "/en", "shop"]], "token string"
    )
    assert_rows_equal(
        urls.index_rules(rules_df, tokens_df).select("rule", "token"),
        expected_tokens.items(),
    )


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark, corpus):
    pages_df = corpus("pages", [(1, "http://a/")])
    rules_df = spark.createDataFrame([], RULES_SCHEMA)
    assert_rows_equal(
        urls.apply_url_rules(pages_df, rules_df, urls.BLOCK).select("rule", "verdict"),
        [(None, "block")],
    )
    assert urls.apply_url_rules(corpus("pages", []), rules_df).collect() == []
