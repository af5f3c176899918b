"""The URL filter: parsing and rules on single URLs, the model on made-up sites."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlens.llm import url_filter


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")


def test_parts_and_rules(spark):
    cases = {
        "https://Blog.Example.NET/EN/1?q=/en/": ("blog.example.net", "/EN/1", "net/", "block"),
        "http://example.net/en/": ("example.net", "/en/", "example.net/en/", "allow"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/": ("example.net", "", None, "allow"),
        "http://a.example.com/de/7#top": ("a.example.com", "/de/7", "example.com/de/", "block"),
        "http://x.org/fr/://y.net/": ("x.org", "/fr/://y.net/", "org/fr/", "allow"),
        "x.net/en/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "ftp://ÄB.org/" + "a" * 5000: ("Äb.org", "/" + "a" * 5000, None, "allow"),
    }
    rows = url_filter.url_verdicts(pages(spark, cases)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(cases.values())


def test_model_blocks_sites_like_the_rejected_ones(spark):
    # Made-up site names.
    clean = [f"https://{w}.example.com/en/{i}" for i in range(1200) for w in ("garden", "library", "weather", "kitchen")]
    bad = [f"https://{w}-{i % 7}.example.com/en/{i}" for i in range(60) for w in ("casino", "mega-casino")]
    unseen = ["https://megacasinos.example.com/en/1", "https://gardens.example.com/en/1"]
    docs = pages(spark, [*clean, *bad, *unseen, unseen[0]])
    found = [r.verdict for r in url_filter.url_verdicts(docs.union(docs)).orderBy("page_id").collect()]
    assert found == ["allow"] * len(clean) + ["block"] * len(bad) + ["block", "allow", "block"]


def test_scores_equal_the_plain_recursion(spark):
    urls = [(f"http://{h}.com/{i % 9}", h == "bets") for i in range(40) for h in ("news", "nets", "bets")]
    weights = url_filter.fit_weights(spark.createDataFrame(urls, "url string, rejected boolean"))
    counts = {True: Counter(), False: Counter()}

    def marked(url):
        return url_filter.START + re.sub(r"\d", "0", url.split("://")[1]) + url_filter.END

    for url, rejected in urls:
        text = marked(url)
        counts[rejected].update(text[i:j] for j in range(1, len(text) + 1) for i in range(max(0, j - url_filter.LONGEST), j))
    known = {g for g in counts[True] | counts[False] if counts[True][g] + counts[False][g] >= url_filter.LEAST_SEEN}

    def chance(part, kind):
        if not part:
            return 1 / url_filter.CHARACTERS
        total = sum(counts[kind][g] for g in known if g[:-1] == part[:-1] and len(g) == len(part))
        seen = counts[kind][part] if part in known else 0
        return (seen + url_filter.SMOOTHING * chance(part[1:], kind)) / (total + url_filter.SMOOTHING)

    def score(url):
        text = marked(url)
        parts = [text[max(0, j - url_filter.LONGEST) : j] for j in range(1, len(text) + 1)]
        return sum(math.log(chance(p, True)) - math.log(chance(p, False)) for p in parts) / len(parts)

    tried = ["http://bets.com/3", "http://news.com/77", "http://zzz"]
    rows = url_filter.score_urls(spark.createDataFrame([(u,) for u in tried], "url string"), weights).collect()
    single = {kind: sum(counts[kind][g] for g in known if len(g) == 1) + url_filter.SMOOTHING for kind in counts}
    empty_context = math.log(single[False] / single[True])
    assert {r.url: r.score for r in rows} == pytest.approx({u: score(u) - empty_context for u in tried})


def test_no_pages(spark):
    assert url_filter.url_verdicts(pages(spark, ["a"]).where(F.lit(False))).count() == 0
