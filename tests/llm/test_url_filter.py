"""Address parts and rules against a plain model; verdicts on addresses the model never saw."""

import re

import pytest

from marginbook.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit(url_filter.labelled_urls(spark))


def plain_rule(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if path.startswith(r[r.index("/"):])
            and ("." + host).endswith("." + r[:r.index("/")])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules_equal_a_plain_model(spark, model):
    urls = [None, "", "no scheme", "http://", "http://A.NET/x", "https://net/", "http://a.net", "http://planet/x", "x://net/#/en/",
            "http://a.example.net/en/1?u=http://b.org/fr/", "http://a.example.net/de/", "http://notexample.net/en/",
            "HTTP://Éx.ORG/fr/Ü", "http://b.org/FR/", "http://example.com/de/\nnew", "http://www.example.com/den",
            "http://c.example.com/?/de/", "a\nb://q.org/fr/://x", "http://long.net/" + "en/" * 60_000, "http://a.net/x"]
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)] + [(None, None, None, None)],
                                  "page_id long, url string, host string, grams string")
    rows = {r["page_id"]: r for r in url_filter.judge(pages, RULES, model).collect()}
    assert len(rows) == len(urls) + 1
    for i, url in enumerate(urls):
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == plain_rule(url)
        if rows[i]["rule"]:
            assert rows[i]["verdict"] == RULES[rows[i]["rule"]]
    assert rows[0]["verdict"] == rows[None]["verdict"] == "allow"
    assert url_filter.judge(pages.limit(0), RULES, model).count() == 0


def test_unseen_addresses_are_judged_by_their_words(spark, model):
    # Invented addresses, none of them in the labelled table.
    bad = ["https://grand-casino.example.com/en/1", "http://poker-bets.example.org/77", "https://adult-movies.example.com/x",
           "http://m.cheap-pills-now.example.org/3", "https://ads-click.example.com/i", "http://free-casino.example.org/de/4",
           "https://spam-links-farm.example.com/9", "http://xxx-cams.example.org/1"]
    good = ["https://www.townhall.example.com/en/minutes", "http://blog.mountaineers.example.org/ropes", "https://thenorth.example.com/es/4419",
            "https://school.example.org/maths/7", "http://m.painters.example.com/oil", "https://violin.example.com/strings?page=3",
            "https://tionther.example.com/en/5512#top", "http://harbour.example.org/ships/88.html"]
    pages = spark.createDataFrame(list(enumerate(bad + good)), "page_id long, url string")
    blocked = {r["page_id"] for r in url_filter.judge(pages, {}, model).where("verdict = 'block'").collect()}
    assert len(blocked & set(range(len(bad)))) >= len(bad) - 1
    assert len(blocked - set(range(len(bad)))) == 0
