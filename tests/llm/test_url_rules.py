"""Address rules against a plain test of every rule. The addresses and rules are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from rosterline.llm import url_rules

URLS = [None, "", "no address", "http://", "http://a.com", "HTTP://WWW.A.Com/X?y=http://b.net/", "https://a.com/x/../x#top", "ftp://a.com?x/",
        "http://a.com:80/x/", "http://é.com/é", "x://y://a.com/", "http://a..com/x", "http://com/", "http://a.com/\nx", "http://b.net/" + "x" * 5000]
RULES = [("com", "/", "allow"), ("a.com", "/x", "block"), ("www.a.com", "", "allow"), ("a.com", "/x/", "allow"), ("a.com", "/x/", "block"),
         ("net", "/xxx", "block"), ("A.b.com", "/x/y/", "block"), ("b.com", "/x/y/z", "allow")]


def expected(url, rules, default):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if c.isascii() else c for c in m[1]), m[2]) if m else ("", "")
    fits = [(len(h), len(p), v, h.lower() + p) for h, p, v in rules
            if ("." + host).endswith("." + h.lower()) and path.startswith(p)]
    best = max(fits, default=(0, 0, default, None))
    return host, path, best[3], best[2]


@pytest.mark.parametrize("most", [1000, 3])
def test_trie_and_join_agree_with_every_rule_tested(spark, most):
    random.seed(3)
    made = ["http://" + ".".join(random.choices(["a", "b", "www", "com", "net"], k=random.randint(1, 4))) +
            "".join(random.choices(["/", "x", "y", "/x/"], k=random.randint(0, 5))) for _ in range(300)]
    urls = URLS + ["http://www.a.com/x/y/z", "http://q.a.b.com/x/y/z"] + made
    pages = spark.createDataFrame([(n, u, "mine") for n, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge(pages, rules, default="block", max_broadcast=most).collect()}
    assert got == {n: expected(u, RULES, "block") for n, u in enumerate(urls)}


def test_no_rules_no_pages_and_repeated_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (1, "http://a.com/"), (None, None)], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r.verdict for r in url_rules.judge(pages, none).collect()] == ["allow"] * 3
    assert url_rules.judge(pages.limit(0), none).count() == 0


@pytest.mark.parametrize("rule", [("a.com", "x", "allow"), ("a.com", "/", "maybe"), (None, "/", "allow"), ("a.com", None, "allow")])
def test_rules_that_make_no_sense_are_refused(rule):
    with pytest.raises(ValueError):
        url_rules.checked([rule])
