"""URL rules from a table, against testing every rule on every URL."""

from __future__ import annotations

import random
import re

import pytest

from ridgeline.llm import url_filters as U


def _decided(url: str, rules: list[tuple[U.Rule, re.Pattern]]) -> tuple[str | None, str]:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url)
    text = found[1].lower() + found[2] if found else ""
    fits = [rule for rule, pattern in rules if pattern.search(text)]
    best = max(fits, key=lambda r: (r.rank, r.name), default=None)
    return (best.name, best.verdict) if best else (None, "allow")


@pytest.mark.parametrize("sent_to_all", [2_000_000, 10])
def test_thousands_of_rules_decide_like_testing_each(spark, monkeypatch, sent_to_all):
    """Hosts, paths and rules are made up at random from a few words, so that many rules fit the same URL."""
    monkeypatch.setattr(U, "DIMENSION_BROADCAST_ROWS", sent_to_all)
    rng = random.Random(4)
    words = ["a", "b", "news", "shop", "x-1", "c_d", "é"]

    def site():
        path = "/".join(rng.choice(words) for _ in range(rng.randrange(3)))
        return ".".join(rng.choice(words) for _ in range(rng.randrange(1, 4))) + rng.choice([".net", ".Org"]) + "/" + path
    sites = {site(): rng.choice(["allow", "block"]) for _ in range(3000)}
    urls = sorted({"http://" + site() + rng.choice(["", "/", "?a", "s/b#c"]) for _ in range(600)} | {"", "no url", "http://"})
    table = spark.createDataFrame([*sites.items(), (None, "block"), ("a.net/", None)], "site string, verdict string")
    rules = [U.site_rule(*s) for s in sites.items()]
    made = {r.name: (r.verdict, r.pattern, set(r.words), r.rank) for r in U.site_rules(table).collect()}
    assert made == {r.name: (r.verdict, r.pattern, set(r.words), r.rank) for r in rules}
    judged = U.judge(spark.createDataFrame([(u,) for u in urls], "url string"), U.site_rules(table)).collect()
    compiled = [(r, re.compile(r.pattern)) for r in rules]
    assert {r.url: (r.rule, r.verdict) for r in judged} == {u: _decided(u, compiled) for u in urls}
    assert sum(r.rule is not None for r in judged) > 100


def test_no_rules_and_rules_without_words(spark):
    urls = spark.createDataFrame([("http://a.net/",), (None,)], "url string")
    sites = spark.createDataFrame([("/", "block")], "site string, verdict string")
    for none in ([], U.site_rules(sites.limit(0))):
        assert {(r.url, r.rule, r.verdict) for r in U.judge(urls, none, "block").collect()} == {("http://a.net/", None, "block"), (None, None, "block")}
    with pytest.raises(ValueError):
        U.judge(urls, U.site_rules(sites))
