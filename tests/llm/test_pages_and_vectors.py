"""URL verdicts and vector search against plain Python."""

import random

import numpy as np

import pytest

from hourglass.llm import near_vectors, top_k_search
from hourglass.llm.top_k_search import top_k_inner_product
from hourglass.llm.url_filter import Rule, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "a.org", "/x/")]


def test_urls_follow_the_longest_rule_then_the_list(spark):
    urls = [
        ("https://A.org/x/1", "a.org", "/x/1", "a.org/x/", "block"),
        ("https://b.a.org/y?q", "b.a.org", "/y", "org/", "allow"),
        ("http://www.c.com/p/?utm_source=z#t", "www.c.com", "/p/", None, "block"),
        ("http://c.com/q", "c.com", "/q", None, "allow"),
        ("norg.com", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)], "page_id long, url string, block string")
    listed = spark.createDataFrame([("c.com/p",), (None,)], "address string")
    rows = judge_urls(pages, RULES, listed).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [u[1:] for u in urls]
    assert judge_urls(pages, RULES, listed.limit(0)).where("listed").count() == 0


@pytest.mark.parametrize("small_blocks", [False, True])
def test_best_inner_products_with_ties(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(top_k_search, "PIVOTS", 8)
        monkeypatch.setattr(top_k_search, "VECTOR_BLOCK", 20)
        monkeypatch.setattr(top_k_search, "QUERY_BLOCK", 2)
    draw = random.Random(1)
    vectors = {i: [draw.randint(-9, 9) for _ in range(6)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 320)}
    rows = [*vectors.items(), (900, None), (901, [1, None, 2, 3, 4, 5]), (902, [])]
    found = top_k_inner_product(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id % 50 = 0", 5).collect()
    expected = set()
    for q in range(0, 320, 50):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, n + 1, i, -score) for n, (score, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in found} == expected


def test_groups_out_of_reach_are_left_out():
    # Two far groups; queries beside one need nothing of the other.
    pivots = np.array([[100.0, 0.0], [-100.0, 0.0]])
    summary = {0: np.array([0.0, 1.0, 2.0]), 1: np.array([0.0, 1.0, 2.0])}
    batch = top_k_search.pd.DataFrame({"query_id": [1, 2], "vector": [[90, 0], [-90, 1]]})
    (reached,) = top_k_search._reachable(pivots, summary, 1)([batch])
    assert reached["cells"].to_list() == [[0], [1]]


def test_links_between_near_vectors(spark, monkeypatch):
    # Copies with some noise in groups of 2 to 300, of which the largest is cut into blocks.
    monkeypatch.setattr(near_vectors, "BLOCK", 50)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(8, 32))
    groups = [centres[i] + draw.normal(size=(n, 32)) * noise for i, (n, noise) in enumerate([(300, 0.15), (2, 0.1), (40, 0.3), (60, 0.25), (5, 0.0)])]
    rows = np.concatenate([*groups, draw.normal(size=(300, 32))])
    cosine = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = cosine @ cosine.T >= 0.9
    vectors = [(i, list(map(float, row))) for i, row in enumerate(rows)]
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [None] * 32), (1004, [1.0]), (1005, []), (None, vectors[0][1]), vectors[7]]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors + odd], "vec_id long, embedding array<double>, links int")
    found = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    assert found.keys() == {*range(len(rows)), *range(1000, 1006)}
    counts = linked.sum(axis=1) - 1
    assert all(found[i].n_links <= n for i, n in enumerate(counts))
    assert sum(r.n_links for r in found.values()) >= 0.98 * counts.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1006))
    assert {found[i].component_id for i in range(300)} == {0} and sum(found[i].kept for i in range(300)) == 1
    assert near_vectors.near_vectors(table.limit(0)).count() == 0
