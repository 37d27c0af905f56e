"""Match URLs against allowlists and blocklists of any size.

Each rule is compiled to a regular expression and indexed by a literal token that every matching URL
must contain, choosing the least frequent among the URLs. Joining on tokens gives a few candidate
rules per URL, and only their expressions are evaluated.

Rules have the columns `rule`, `verdict`, `kind`, `regex` and `tokens`. Build them with `site_rules`
and `pattern_rules`, whose results can be unioned.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.llm.frames import materialize_and_cleanup
from coursemart.operators.frames import unique_column_name
from coursemart.operators.joins import salted_lookup

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

_TOKEN_PATTERN = "[a-z0-9]+"
# Exclude rule tokens adjacent to a wildcard, as they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
_HOST_OR_SUBDOMAIN_PATTERN = r"\A(?:[^/?#]*\.)?"
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(_lower_ascii(text), F.lit(pattern), 0))


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"(\p{Punct})", r"\\$1")


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into its ASCII-lowercased host, path and query (including the `?`).

    All three are empty if the URL has no `://`.
    """
    url = F.coalesce(url.cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return _lower_ascii(host), path, query


def _build_rules(
    df: DataFrame, kind: str, rule: Column, regex: Column, glob: Column
) -> DataFrame:
    """Build validated rules. `glob` is the matched text, with `*` where a URL token may extend."""
    tokens = _extract_tokens(glob, _WHOLE_TOKEN_PATTERN)
    is_valid = (F.size(tokens) > 0) & F.col("verdict").isin(ALLOW, BLOCK)
    error_message = F.concat(
        F.lit("A URL rule needs a verdict and one whole literal token: "), rule
    )
    return df.filter(rule.isNotNull()).select(
        rule.alias("rule"),
        "verdict",
        F.lit(kind).alias("kind"),
        regex.alias("regex"),
        F.when(is_valid, tokens)
        .otherwise(F.raise_error(error_message))
        .alias("tokens"),
    )


def site_rules(sites: DataFrame) -> DataFrame:
    """Build site rules from the `host`, `path` and `verdict` columns.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A null
    path matches any path. Rows with a null host are ignored.
    """
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(_HOST_OR_SUBDOMAIN_PATTERN),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    glob = F.concat(host, F.lit("/"), path, F.lit("*"))
    return _build_rules(sites, SITE, F.concat(host, path), regex, glob)


def pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from the `pattern` and `verdict` columns, using Adblock-style filter syntax.

    Patterns match against host, path and query, ignoring ASCII case. `*` matches any text and `^` a
    token boundary. A leading `||` anchors to the start of the host or a domain label, a leading `|`
    to the start of the host and a trailing `|` to the end. Null patterns are ignored. A pattern
    with no complete token, such as `bet`, cannot be indexed and raises an error; use `^bet^`.
    """
    pattern = F.col("pattern")
    prefix, body, suffix = (
        F.regexp_extract(pattern, r"(?s)\A(\|{0,2})(.*?)(\|?)\z", group)
        for group in (1, 2, 3)
    )
    body_regex = _escape_regex(body)
    for symbol, replacement in {r"\^": r"(?:\A|[^a-z0-9]|\z)", r"\*": ".*"}.items():
        body_regex = F.replace(body_regex, F.lit(symbol), F.lit(replacement))
    start = (
        F.when(prefix == "||", _HOST_OR_SUBDOMAIN_PATTERN)
        .when(prefix == "|", r"\A")
        .otherwise("")
    )
    regex = F.concat(
        F.lit("(?is)"), start, body_regex, F.when(suffix == "|", r"\z").otherwise("")
    )
    leading, trailing = (
        F.when(anchor == "", "*").otherwise("") for anchor in (prefix, suffix)
    )
    return _build_rules(
        patterns, PATTERN, pattern, regex, F.concat(leading, body, trailing)
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent `token` in `url_tokens`.

    Ties are broken by longest token, then alphabetically.
    """
    rule_tokens = materialize_and_cleanup(
        rules.withColumn("token", F.explode("tokens")).drop("tokens")
    )
    token_counts = url_tokens.groupBy("token").count()
    rule_token_counts = materialize_and_cleanup(
        token_counts.join(rule_tokens.select("token").distinct(), "token")
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        salted_lookup(rule_tokens, rule_token_counts, "token", "rule", "left")
        .groupBy("rule", "verdict", "kind", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, its best matching `rule` and the `verdict`.

    Site rules take precedence over patterns; `rule_kind` records which applied. Within a kind, the
    longest rule wins, then block over allow, then the last alphabetically. If no rule matches,
    `rule` is null and the verdict is `default`. This includes null and empty URLs and those
    without `://`.

    Each distinct address is evaluated once, in full, and duplicate rows are kept. Other columns are
    preserved unless they collide with an output column. Empty input gives empty output.
    """
    host, path, query = split_url(F.col("url"))
    address_col = unique_column_name("address", pages)
    best_col = unique_column_name("best", pages)
    parsed = pages.withColumns(
        {"host": host, "path": path, address_col: F.concat(host, path, query)}
    )
    addresses = materialize_and_cleanup(parsed.select(address_col).distinct())
    tokens = addresses.withColumn(
        "token", F.explode(_extract_tokens(F.col(address_col), _TOKEN_PATTERN))
    )
    candidates = salted_lookup(
        tokens,
        materialize_and_cleanup(index_rules(rules, tokens)),
        "token",
        address_col,
    )
    priority = F.struct(
        F.col("kind") == SITE, F.length("rule"), "verdict", "rule", "kind"
    )
    matches = candidates.filter(F.regexp_like(F.col(address_col), F.col("regex")))
    best_matches = materialize_and_cleanup(
        matches.groupBy(address_col).agg(F.max(priority).alias(best_col))
    )
    output_columns = {
        "rule": F.col(best_col)["rule"],
        "rule_kind": F.col(best_col)["kind"],
        "verdict": F.coalesce(F.col(best_col)["verdict"], F.lit(default)),
    }
    joined = salted_lookup(parsed, best_matches, address_col, "page_id", "left")
    return joined.withColumns(output_columns).drop(address_col, best_col)
