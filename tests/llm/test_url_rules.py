"""Tests for URL rules: precedence, pattern matching, and rule indexing. All URLs are synthetic."""

from itertools import product

from deskhours.llm import url_rules
from deskhours.llm.queries import SITE_RULES
from tests.llm import brute_force
from tests.support import collect_as_dict, make_df, sort_rows, collect_sorted


def make_pages_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def make_rules_df(spark, rules):
    return make_df(spark, rules, url_rules.RULE_SCHEMA)


def test_verdicts_match_brute_force(spark):
    hosts = [
        "org",
        "Example.ORG",
        "a.example.org",
        "notexample.org",
        "x.com",
        "xcom",
        "É.com",
        "",
    ]
    hosts += [
        "example.org:80",
        "example.org.",
        "example.org\n",
        "a\nb.org",
        "u@example.org",
    ]
    paths = [
        "",
        "/",
        "/es/",
        "/es",
        "/ES/",
        "/en/1",
        "/en/19",
        "/en/2",
        "/de/x",
        "/x/de/",
        "/fr/",
    ]
    urls = [
        f"http://{host}{path}{suffix}"
        for host, path, suffix in product(hosts, paths, ["", "?/es/", "#x://y"])
    ]
    urls += [
        None,
        None,
        "",
        "example.org/es/",
        "://org/",
        "a?b://x.com/de/" + "é/" * 50_000,
    ]

    result_df = url_rules.apply_url_rules(
        make_pages_df(spark, urls), make_rules_df(spark, SITE_RULES), default=None
    )

    expected = [(url, *brute_force.match_url_rule(url, SITE_RULES)) for url in urls]
    assert collect_sorted(result_df.drop("priority")) == sort_rows(expected)


def test_patterns_priorities_and_ties(spark):
    rules = [
        ("*^bets^*", None, "block", None),
        ("good-bets.net", "/", "allow", 1),
        ("*", "/*.exe", "block", 0),
        ("*cdn*", "", "block", 0),
        ("a.net", "/c++ (x)[$]\\", "block", 0),
        *[("tie.net", "/", verdict, 0) for verdict in ("allow", "block", "allow")],
        *[(None, "/", "block", 9), ("", "/", "block", 9), ("net", "/", None, 9)],
    ]
    expected_verdicts = {
        "http://free-bets.net": "block",
        "http://alphabets.net/": "allow",
        "http://www.good-bets.net/x.exe": "allow",
        "http://a.net/files/setup.exe": "block",
        "http://a.net/files/setup-exe": "allow",
        "http://mycdn7.net/": "block",
        "http://a.net/c++ (x)[$]\\y": "block",
        "http://a.net/ccc x$": "allow",
        "http://tie.net/": "block",
        None: "allow",
    }

    result_df = url_rules.apply_url_rules(
        make_pages_df(spark, expected_verdicts), make_rules_df(spark, rules)
    )

    assert collect_as_dict(result_df.select("url", "verdict")) == expected_verdicts


def test_indexes_each_rule_by_its_rarest_complete_token(spark):
    pages_df = make_pages_df(
        spark, ["http://shop.example.com/en/"] * 5 + ["http://blog.example.com/de/"]
    )
    rules = [("blog.example.com", "/en/"), ("example.com", "/de/1"), ("*log*", "/")]

    index_df = url_rules.index_rules(
        make_rules_df(spark, [(*rule, "block") for rule in rules]), pages_df
    )

    assert collect_as_dict(index_df.select("rule.name", "token")) == {
        "blog.example.com/en/": "blog",
        "example.com/de/1": "/de",
        "*log*/": "",
    }


def test_uses_default_verdict_when_rules_are_empty(spark):
    pages_df = make_pages_df(spark, ["http://a.org/"])

    result_df = url_rules.apply_url_rules(
        pages_df, make_rules_df(spark, []), default="block"
    )

    assert result_df.first().verdict == "block"
