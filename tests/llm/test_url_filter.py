"""Test URL rules and compare the wildcard automaton with regexes. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from salesmix.llm.queries import URL_RULES
from salesmix.llm.url_filter import UrlRule, WildcardAutomaton, apply_url_rules
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df


@pytest.mark.parametrize("count", [0, 1, 7, 300])
def test_automaton_returns_first_matching_glob(count):
    rng = random.Random(count)
    globs = [
        "".join(rng.choices("aabbcé語#**?", k=rng.randint(5, 12))) for _ in range(count)
    ]
    texts = ["".join(rng.choices("abcé語#", k=rng.randrange(16))) for _ in range(2000)]
    patterns = [
        re.compile(glob.replace("?", "[^#]").replace("*", "[^#]*")) for glob in globs
    ]
    expected = [
        next((n for n, p in enumerate(patterns) if p.match(text)), -1) for text in texts
    ]
    assert WildcardAutomaton(globs).first_matches(pa.array(texts)).tolist() == expected


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    extra_rules = ["allow ads?.*.net", "block ads*.x.net"]
    rules = [UrlRule.parse(line) for line in (*URL_RULES, *extra_rules)]
    long_path = "/es/" + "x" * 10**6
    expected = [
        (
            "http://A.Example.ORG/en/12?q=/",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1#top", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        (
            "a://x.net/y.com/de/b://com/de/",
            "x.net",
            "/y.com/de/b://com/de/",
            None,
            "allow",
        ),
        ("http://ads1.y.net", "ads1.y.net", "", "ads?.*.net", "allow"),
        ("http://ads1.x.net/a", "ads1.x.net", "/a", "ads*.x.net", "block"),
        (
            f"://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    result_df = apply_url_rules(
        make_df(spark, [row[:1] for row in expected], "url string"), rules
    )
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_rejects_rule_with_unknown_verdict():
    with pytest.raises(ValueError):
        UrlRule.parse("deny example.org/")
