"""Allow or block URLs using pattern rules, without evaluating every rule against every URL.

Each rule is indexed by its literal token that occurs in the fewest URLs. An equi-join on URL tokens
selects candidate rules, and only their regexes are evaluated. The rules table can be any size;
Spark broadcasts the index only if its measured size is small enough.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhours.llm.documents import (
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from deskhours.operators.joins import join_skewed
from deskhours.workspace import materialize

RULE_SCHEMA = "host string, path string, verdict string, priority int"
_OUTPUT_COLUMNS = ("host", "path", "rule", "priority", "verdict")

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip alphanumeric runs next to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL as the join key for rules that have no literal token.
_CATCH_ALL_TOKEN = ""


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _extract_tokens(host: Column, path: Column, token_pattern: str) -> Column:
    """Return the catch-all token and the distinct host and slash-prefixed path tokens."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(token_pattern), 0) for part in (host, path)
    )
    path_tokens = F.transform(path_tokens, lambda token: F.concat(F.lit("/"), token))
    return F.array_distinct(
        F.concat(F.array(F.lit(_CATCH_ALL_TOKEN)), host_tokens, path_tokens)
    )


def _pattern_to_regex(pattern: Column) -> Column:
    escaped = F.regexp_replace(pattern, r"[\\.+?$|(){}\[\]]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("*"), F.lit(".*")),
        F.lit("^"),
        F.lit(_TOKEN_BOUNDARY_PATTERN),
    )


def tokenize_urls(pages: DataFrame) -> DataFrame:
    """Explode each ``url`` into one ``host, path, token`` row per token."""
    url_parts = pages.select(
        extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    return url_parts.withColumn(
        "token",
        F.explode(_extract_tokens(F.col("host"), F.col("path"), _TOKEN_PATTERN)),
    )


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each distinct compiled ``rule`` with its least frequent ``token`` in ``pages``."""
    host = F.translate("host", ascii_uppercase, ascii_lowercase)
    path = F.coalesce("path", F.lit(""))
    name = F.concat(host, path)
    # The best match is selected with max() on this struct, so fields are in precedence order.
    rule = F.struct(
        F.coalesce("priority", F.lit(0)).alias("priority"),
        F.length(name).alias("length"),
        F.col("verdict"),
        name.alias("name"),
        F.concat(F.lit(r"(?s)(?:\A|\.)"), _pattern_to_regex(host), F.lit(r"\z")).alias(
            "host_regex"
        ),
        F.concat(F.lit(r"(?s)\A"), _pattern_to_regex(path)).alias("path_regex"),
    )
    rule_tokens = rules.filter(F.col("verdict").isNotNull() & (host != "")).select(
        rule.alias("rule"),
        F.explode(
            _extract_tokens(host, F.concat(path, F.lit("*")), _WHOLE_TOKEN_PATTERN)
        ).alias("token"),
    )
    frequencies = tokenize_urls(pages).groupBy("token").agg(F.count("*").alias("urls"))
    sort_key = F.struct(F.coalesce("urls", F.lit(0)), -F.length("token"), "token")
    with_frequencies = join_skewed(rule_tokens, frequencies, ["token"], "left")
    return with_frequencies.groupBy("rule").agg(
        F.min_by("token", sort_key).alias("token")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow"
) -> DataFrame:
    """Match ``url`` to rules, adding ``host``, ``path``, ``rule``, ``priority`` and ``verdict``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. In both parts, ``*`` matches any text and ``^`` matches any position
    that is not between two alphanumeric characters. Matches are ranked by highest priority, then
    longest rule, then ``block`` over ``allow``. ``rule`` concatenates the top rule's host and path.

    If no rule matches, ``rule`` and ``priority`` are null and the verdict is ``default``. A null
    URL, or one without ``://``, has an empty host and path. Rules without a host or verdict are
    ignored; a null path matches all paths and a null priority is 0. Duplicate rows are preserved.
    """
    rule_index = materialize(index_rules(rules, pages), "url-rules")
    is_match = F.rlike("host", F.col("rule.host_regex")) & F.rlike(
        "path", F.col("rule.path_regex")
    )
    best_matches = (
        join_skewed(tokenize_urls(pages), rule_index, ["token"])
        .filter(is_match)
        .groupBy("host", "path")
        .agg(
            F.max(F.col("rule").dropFields("host_regex", "path_regex")).alias("winner")
        )
    )
    parsed_pages = alias_passthrough_columns(pages).withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    with_verdicts = join_skewed(
        parsed_pages, best_matches, ["host", "path"], "left"
    ).withColumns(
        {
            "rule": F.col("winner.name"),
            "priority": F.col("winner.priority"),
            "verdict": F.coalesce("winner.verdict", F.lit(default)),
        }
    )
    return restore_passthrough_columns(with_verdicts, pages, _OUTPUT_COLUMNS)
