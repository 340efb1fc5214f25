"""Match URLs against allow and block rules, using an inverted index on each rule's rarest token.

A URL is joined only to rules indexed under one of its tokens, and regexes are evaluated only for
those candidates. Rules stay in a DataFrame throughout, so this scales to millions of rules.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.tables import unique_column_name
from starsift.operators.lookup import lookup
from starsift.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9]"
# Every URL has this token. Rules with no complete literal token are indexed under it.
_MATCH_ALL_TOKEN = ""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str = "url") -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def url_path(url: Column | str = "url") -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if the URL has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def _tokens(host: Column, path: Column, pattern: str) -> Column:
    """Extract host and path tokens matching `pattern`, prefixing path tokens with a slash."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(pattern), 0) for part in (host, path)
    )
    prefixed_tokens = F.transform(
        path_tokens, lambda token: F.concat(F.lit("/"), token)
    )
    return F.array_distinct(
        F.concat(F.array(F.lit(_MATCH_ALL_TOKEN)), host_tokens, prefixed_tokens)
    )


def _wildcard_to_regex(prefix: str, pattern: Column, suffix: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.concat(
        F.lit(f"(?s){prefix}"), F.regexp_replace(escaped, r"\*+", ".*"), F.lit(suffix)
    )


def _tokenize_rules(rules: DataFrame) -> DataFrame:
    """Return each rule with its regexes, one row per complete token a matching URL must contain."""
    host = _ascii_lower(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    token_pattern = rf"(?<!{_TOKEN_CHAR_PATTERN}|\*){_TOKEN_CHAR_PATTERN}++(?!\*)"
    return (
        rules.filter(F.col("rule").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .select("rule", "verdict")
        .distinct()
        .select(
            "rule",
            "verdict",
            _wildcard_to_regex(r"(?:\A|\.)", host, r"\z").alias("host_regex"),
            _wildcard_to_regex(r"\A", path, "").alias("path_regex"),
            F.explode(_tokens(host, F.concat(path, F.lit("*")), token_pattern)).alias(
                "token"
            ),
        )
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by whichever of its tokens is least frequent in `url_tokens`."""
    rule_tokens = materialize(_tokenize_rules(rules))
    token_counts = lookup(
        url_tokens.groupBy("token").count(),
        rule_tokens.select("token"),
        "token",
        how="left_semi",
    )
    rule_token_counts = lookup(
        rule_tokens, materialize(token_counts), "token", how="left"
    ).fillna({"count": 0})
    sort_key = F.struct(F.col("token") == _MATCH_ALL_TOKEN, "count", "token")
    grouped_by_rule = rule_token_counts.groupBy(
        "rule", "verdict", "host_regex", "path_regex"
    )
    return materialize(grouped_by_rule.agg(F.min_by("token", sort_key).alias("token")))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule` and `verdict` columns, based on `url`.

    `rules` has `(rule, verdict)`. A rule such as `example.com/en/` matches that host and its
    subdomains if the path starts with `/en/`, and `*` matches any text. The longest matching rule
    takes precedence; ties are broken by `block` first, then alphabetically. If no rule matches,
    `rule` is null and the verdict is `default`. Null rules and rules with a verdict other than
    `allow` or `block` are ignored.

    Each input row is returned exactly once, including duplicates. A URL that is null or lacks `://`
    has an empty host and path. Pass only the columns you need, as the rows are joined to their
    verdicts.
    """
    parsed_pages = pages.withColumns({"host": url_host(), "path": url_path()})
    distinct_urls = materialize(parsed_pages.select("host", "path").distinct())
    tokens = F.explode(_tokens(F.col("host"), F.col("path"), f"{_TOKEN_CHAR_PATTERN}+"))
    url_tokens = distinct_urls.withColumn("token", tokens)

    candidates = lookup(url_tokens, index_rules(rules, url_tokens), "token")
    matches = candidates.filter(
        F.regexp_like("host", "host_regex") & F.regexp_like("path", "path_regex")
    )
    precedence = F.struct(-F.length("rule"), F.col("verdict") == ALLOW, "rule")
    match_col = unique_column_name(parsed_pages, "best")
    best_matches = matches.groupBy("host", "path").agg(
        F.min_by(F.struct("rule", "verdict"), precedence).alias(match_col)
    )
    # Materialize the matches so AQE can split a partition skewed by a heavily duplicated URL.
    joined = parsed_pages.join(materialize(best_matches), ["host", "path"], "left")
    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default))
    return joined.withColumns(
        {"rule": F.col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)
