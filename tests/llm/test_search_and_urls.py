"""Nearest vectors against exact search, and url verdicts on hand-made sites."""

import numpy as np
from pyspark.sql import functions as F

from footfall.llm.nearest import nearest
from footfall.llm.url_templates import Rule, judge_urls

VECTORS = "vec_id BIGINT, embedding ARRAY<FLOAT>, score STRING"


def exact(rows, k):
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    for i in np.flatnonzero(ids % 100 == 0):
        distance = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, distance)) if ids[j] != ids[i]][:k]
        yield ids[i], [(int(ids[j]), distance[j]) for j in order]


def test_recall_ties_and_unusable_vectors(spark):
    random = np.random.default_rng(1)
    rows = [(i, random.normal(size=32).tolist(), "x") for i in range(3000)]
    rows += [(5000 + i, rows[100][1], "x") for i in range(15)]  # copies tie at distance 0
    odd = [(4001, None, "x"), (4002, [0.0] * 32, "x"), (4003, [float("nan")] * 32, "x"), (4004, [None] * 32, "x"),
           (4005, [1.0], "x"), (None, rows[0][1], "x"), (4100, [float("inf")] * 32, "x"), (4006, [], "x")]
    found = nearest(spark.createDataFrame(rows + odd, VECTORS), lambda i: i % 100 == 0, block_rows=1000, block_queries=10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = dict(exact(rows, 10))
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    assert got[100] == [(5000 + i, 0.0) for i in range(10)]
    distances = {(q, i): d for q, near in dict(exact(rows, len(rows))).items() for i, d in near}
    assert all(score == distances[q, i] for q, near in got.items() for i, score in near)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], "x"), (1, [1.0, 0.0], "x"), (2, [1.0, 2.0], "x")], VECTORS)
    assert [tuple(r) for r in nearest(few, lambda i: i == 0).orderBy("rank").collect()] == [(0, 1, 2, 0.0), (0, 2, 1, 2.0)]
    assert nearest(few.limit(0), lambda i: i == 0).count() == 0
    assert nearest(few.limit(1), lambda i: i == 0).count() == 0


def test_urls_by_rule_and_by_learned_template(spark):
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "shop.com", "/ads/")]
    known = {"http://a.net/x": ("a.net", "/x", "net/", "block"), "https://WWW.Example.NET/en/1?q=/de/": (
        "www.example.net", "/en/1", "example.net/en/", "allow"), "http://net": ("net", "", None, "allow"),
        "http://xnet/": ("xnet", "/", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "\nhttp://Odd.net/a": ("odd.net", "/a", "net/", "block"),
        "http://notexample.net/en/1": ("notexample.net", "/en/1", "net/", "block"),
        # A page beside the blocked ones, which no rule covers, shares their template.
        "http://shop.com//ads/77": ("shop.com", "//ads/77", None, "block"),
        "http://shop.com/news/77": ("shop.com", "/news/77", None, "allow")}
    urls = [*known, *(f"http://shop.com/ads/{i}" for i in range(40)), *(f"http://shop.com/news/{i}" for i in range(60))]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id BIGINT, url STRING, host STRING")
    judged = judge_urls(pages.union(pages.limit(1)), rules)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert judged.count() == len(urls) + 1
    assert [got[i] for i in range(len(known))] == list(known.values())
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judged.filter(F.col("host").isNull() | F.col("path").isNull() | F.col("verdict").isNull()).count() == 0


def test_merged_branches_keep_the_purity_of_their_parent(spark):
    pages = spark.createDataFrame([(0, "http://a.com/de/1"), (1, "http://a.com/de/2"), (2, "http://a.com/en/3")],
                                  "page_id BIGINT, url STRING")
    judged = {r.page_id: r for r in judge_urls(pages, [Rule("block", "a.com", "/de/")]).collect()}
    assert [judged[i].verdict for i in range(3)] == ["block", "block", "allow"]
    assert {r.purity for r in judged.values()} == {2 / 8}


def test_templates_reach_as_deep_as_the_paths(spark):
    urls = ["http://a.com//x/y/z/ads/77", "http://a.com/x/y/z/news/77", *(f"http://a.com/x/y/z/ads/{i}" for i in range(20)),
            *(f"http://a.com/x/y/z/news/{i}" for i in range(30))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")
    judged = {r.page_id: r for r in judge_urls(pages, [Rule("block", "a.com", "/x/y/z/ads/")]).collect()}
    assert len(judged) == len(urls)
    assert (judged[0].rule, judged[0].verdict, judged[1].verdict) == (None, "block", "allow")
