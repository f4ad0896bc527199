"""URL verdicts from the tree of path templates, against a plain Python tree."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from growthkit.llm import url_filter

RULES = [("block", "net", "/es/"), ("block", "news.net", "/user/a"), ("allow", "news.net", "/help/"), ("block", "news.net", "/tag/x/y")]


def _verdicts(spark, urls, rules=RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {urls[r.page_id]: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}


def _plain_tree(urls: list[str]) -> dict[str, str]:
    """The same verdicts for ``http://`` URLs without query, from nested loops."""
    ruled, shapes, spelled = {}, {}, {}
    for url in urls:
        host, _, rest = url[7:].partition("/")
        path = "/" + rest
        fits = [(len(h + p), v, p) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, ruled[url], by = max(fits, default=(0, None, "/"))
        spelled[url] = by.count("/") - 1
        parts = path.rstrip("/").lower().split("/")[:4]
        shapes[url] = (host, *["*" if re.search("[0-9]", s) or len(s) > 32 else s for s in parts])
    for level in (1, 2, 3):
        at = lambda u: shapes[u][:level + 2]
        known = {n for n in map(at, urls) if sum(at(u) == n for u in urls) >= 3 or any(at(u) == n and spelled[u] >= level for u in urls)}
        shapes = {u: s if len(s) < level + 2 or s[:level + 2] in known else (*s[:level + 1], "*", *s[level + 2:]) for u, s in shapes.items()}
    blocked, weight = defaultdict(int), defaultdict(float)
    for url in urls:
        for end in range(3, len(shapes[url]) + 1):
            blocked[shapes[url][:end]] += ruled[url] == "block"
            weight[shapes[url][:end]] += 1.0 if ruled[url] else 0.5
    bad = set()
    for node in [n for n in blocked if blocked[n]]:
        around = [n for n in blocked if blocked[n] and n[:-1] == node[:-1]]
        b, w = sum(blocked[n] for n in around), sum(weight[n] for n in around)
        if abs(blocked[node] - b / w * weight[node]) > 1.64 * (b / w * (1 - b / w) * weight[node]) ** 0.5:
            b, w = blocked[node], weight[node]
        if (b + 0.5) / (w + 5) > 0.5:
            bad.add(node)
    return {u: ruled[u] or ("block" if shapes[u] in bad else "allow") for u in urls}


def test_verdicts_equal_a_plain_tree(spark):
    rng = random.Random(5)
    hosts, words = ["news.net", "www.news.net", "shop.org", "b.net"], ["es", "ES", "user", "help", "tag", "x", "y", "ab", "about", "Alice", "a17", "z"]
    urls = sorted({f"http://{rng.choice(hosts)}/" + "/".join(rng.choices(words, k=rng.randint(0, 4))) + rng.choice(["", "/"]) for _ in range(900)})
    got = _verdicts(spark, urls)
    assert got == _plain_tree(urls)
    assert len(set(got.values())) == 2


def test_unrelated_sections_change_no_verdict(spark):
    blocked = [f"http://a.net/es/about/{n}" for n in range(10)]
    others = ["http://a.net/es", "http://a.net/ES/about/11", "http://a.net/en/about", "http://a.net/", "http://a.net"]
    few, many = (_verdicts(spark, blocked + others + [f"http://a.net/{'x' * n}/about" for n in range(1, size)]) for size in (5, 30))
    assert [few[u] for u in others] == ["block", "block", "allow", "allow", "allow"]  # also without the slash and in capitals
    assert [many[u] for u in others] == [few[u] for u in others]
    assert {v for u, v in many.items() if u.endswith("x/about")} == {"allow"}


def test_a_branch_is_blocked_with_what_most_of_it_is(spark):
    users = [f"http://news.net/user/{name}/posts" for name in ("ada", "al", "amy", "ann", "art", "ava", "abe", "bob")]
    assert _verdicts(spark, users)[users[-1]] == "block"
    more = users + [f"http://news.net/user/{c * 3}/posts" for c in "cdefghijklmnopqrstuvwxyz"]
    assert _verdicts(spark, more)[users[-1]] == "allow"


def test_no_rules_odd_urls_and_an_empty_table(spark):
    urls = ["http://a.net/es/1", "", "://", "http:///x", "http://a.net/" + "long/" * 20_000]
    assert set(_verdicts(spark, urls, []).values()) == {"allow"}
    pages = spark.createDataFrame([(1, None, "x"), (1, None, "x")], "page_id long, url string, verdict string")
    assert [tuple(r) for r in url_filter.judge_urls(pages, RULES).collect()] == [(1, "", "", None, "allow")] * 2
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
