"""URL parts and rules against plain Python; trust on a graph small enough to follow."""

import random
from collections import Counter

from tilewise.llm.url_trust import RULES, judge_urls, page_verdicts, spread


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host, path = rest[:cut], rest[cut:]
    end = min([i for i in map(path.find, "?#") if i >= 0], default=len(path))
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path[:end]


def rule_of(host, path):
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return max(fits, key=len, default=None)


def test_parts_and_rules(spark, small_dir):
    urls = [None, "", "no scheme", "http://", "http://A.Org", "x://ÄB.org/q?r#s", "http://org/", "http://notorg/", "http://a.com/fr", "http://a.com/fr/x",
            "http://a.example.org/es/1", "http://example.org/en/12", "http://b.example.org/en/2", "http://a.com?u=http://b.org/", "http://a.com#/fr/", "http://a://b/c", "http://a.com/de/\nx"]
    urls += [r.url for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate([*urls, *urls[:5]])], "page_id long, url string, html string, host string")
    rows = judge_urls(pages).collect()
    assert len(rows) == len(urls) + 5
    for r in rows:
        url = [*urls, *urls[:5]][r.page_id]
        assert (r.host, r.path) == parts(url), url
        assert r.rule == rule_of(r.host, r.path), url
        assert r.rule is None or r.verdict == RULES[r.rule]


def test_distrust_runs_against_links_and_trust_along(spark):
    link = '<a class="x" href="https://{}/page">text</a>'.format
    pages = [(1, "http://good.a/", link("friend.b")), (2, "http://friend.b/", None), (3, "http://shady.c/", link("bad.d") + link("BAD.d")), (4, "http://bad.d/", ""), (5, "http://alone.e/", "")]
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), {"good.a/": "allow", "bad.d/": "block"}).collect()
    assert {r.page_id: r.verdict for r in rows} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow"}


def test_every_page_has_a_verdict(spark, small_dir):
    rows = page_verdicts(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert Counter(r.verdict for r in rows).keys() == {"allow", "block"}
    assert judge_urls(spark.read.parquet(f"{small_dir}/pages.parquet").limit(0)).count() == 0


def test_ranks_equal_a_plain_iteration_and_reach_far(spark):
    rng = random.Random(8)
    chain = [(f"h{i}", f"h{i + 1}", 1.0) for i in range(25)]
    links = sorted({(a, b): (a, b, float(rng.randrange(1, 5))) for a, b in ((f"x{rng.randrange(12)}", f"x{rng.randrange(12)}") for _ in range(40)) if a != b}.values())
    seeds = [("allow", "h0", 0.5), ("allow", "x1", 0.5), ("block", "x2", 1.0)]
    got = {(r.kind, r.host): r.rank for r in spread(spark.createDataFrame([*chain, *links], "source string, target string, weight double"), spark.createDataFrame(seeds, "kind string, host string, seed double")).collect()}
    expected = {}
    for kind in ("allow", "block"):
        edges = [(a, b, w) if kind == "allow" else (b, a, w) for a, b, w in [*chain, *links]]
        total = Counter()
        for a, _, w in edges:
            total[a] += w
        start = {h: 0.15 * s for k, h, s in seeds if k == kind}
        ranks = Counter(start)
        for _ in range(300):
            turn = Counter(start)
            for a, b, w in edges:
                turn[b] += 0.85 * ranks[a] * w / total[a]
            ranks = turn
        expected |= {(kind, h): r for h, r in ranks.items() if r > 0}
    assert got.keys() == expected.keys() and ("allow", "h25") in got
    assert all(abs(got[k] - r) < 1e-3 for k, r in expected.items())
