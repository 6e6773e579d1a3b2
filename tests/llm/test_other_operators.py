"""Neighbours, preference pairs, URL filters and components, against plain computations."""

import random
from urllib.parse import urljoin

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import neighbours, preferences, url_filters
from ledgerlens.operators import components


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 16)).astype("float32")
    x[100:160] = x[7]  # many equal vectors: ties go to the smaller id
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(7, x[7].tolist()), (900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, x[0].tolist()), (904, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    got = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 7 == 0, k=20).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    x = x.astype(float)
    for q in range(0, 300, 7):
        score = (x * x[q]).sum(1)
        assert got[q] == [k for k in np.lexsort((np.arange(300), -score)).tolist() if k != q][:20]
    assert set(got) == set(range(0, 300, 7))
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_preference_pair_shares_its_prompt(spark):
    # made-up chat turns
    kind = "array<struct<role:string,text:string>>"
    ask, good, bad = ("user", "Tea?"), ("assistant", "Yes <|end|>"), ("assistant", "No")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [ask]), (4, [], []), (5, [(None, None), good], [(None, None)])]
    df = spark.createDataFrame(rows, f"id int, chosen {kind}, rejected {kind}")
    got = {r.id: r for r in preferences.preference_pairs(df).collect()}
    assert got[1].prompt == "<|turn|>user\nTea?<|end|>\n" and got[1].n_prompt_turns == 1
    span = got[1].chosen_spans[0]
    assert got[1].chosen_text[span.start : span.end] == "Yes < |end|><|end|>\n"
    assert (got[2].n_prompt_turns, got[2].chosen_text, got[2].rejected_spans) == (2, "", [])
    assert (got[3].prompt, got[3].rejected_text, got[3].rejected_spans) == ("", got[1].prompt, [])
    assert got[4].n_prompt_turns == 0 and got[5].n_prompt_turns == 1


def test_aliases_share_a_block_unless_one_is_allowed(spark):
    urls = ["http://a.bad.org/x", "https://good.org/1", "https://new.org/1", "https://mixed.org/1", "no address", None, "HTTP://A.BAD.ORG", "https://xbad.org/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([(urls[2], urls[0]), (urls[3], urls[0]), (urls[4], None)], "a string, b string")
    rules = spark.createDataFrame([("block", "bad.org", "/"), ("allow", "good.org", "/")], "verdict string, host string, path string")
    judge = lambda links: {r.page_id: (r.rule, r.verdict) for r in url_filters.judge_urls(pages, links, rules).collect()}
    got = judge(links)
    assert got[0] == ("bad.org/", "block") and got[2] == (None, "block") and got[3] == (None, "block")
    assert [got[k] for k in (4, 5, 6, 7)] == [(None, "allow")] * 4
    got = judge(links.union(spark.createDataFrame([(urls[1], urls[3])], "a string, b string")))
    assert got[0][1] == "block" and got[2] == got[3] == (None, "allow")


def test_link_targets_are_read_as_browsers_do(spark):
    base = "https://a.org/d/e/page?q=1"
    targets = ["x", "./x", "../x", "../../../x?y=../z", "/x/./y/..", "//b.org/x", "?p=2", "HTTP://c.org", "x/", "..", "../x#part"]
    df = spark.createDataFrame([(t, urljoin(base, t)) for t in targets], "target string, want string")
    got = df.select("target", url_filters.absolute(F.col("target"), F.lit(base)).alias("got"), "want").collect()
    same = lambda url: url.replace("HTTP", "http")
    assert {r.target: same(r.got) for r in got} == {r.target: same(r.want) for r in got}
    none = spark.createDataFrame([("",), ("#top",), ("mailto:a@b.org",), ("javascript:void(0)",)], "target string")
    assert none.where(url_filters.absolute(F.col("target"), F.lit(base)).isNotNull()).count() == 0


def test_links_in_pages_are_found_in_any_spelling(spark):
    # made-up pages
    html = [
        "<link rel='canonical' href='https://b.org/1'>",
        '<LINK HREF="/2?a=1&amp;b=2" data-x REL=CANONICAL>',
        '<meta content="0; URL=\'../3/\'" http-equiv="Refresh">',
        "<link rel=stylesheet href=canonical.css><a href=/no>refresh</a>",
        None,
    ]
    pages = spark.createDataFrame([(f"https://a.org/p/{k}", h) for k, h in enumerate(html)] + [(None, html[0]), ("x", html[0])], "url string, html string")
    got = {(r.a, r.b) for r in url_filters.page_links(pages).collect()}
    assert got == {
        ("https://a.org/p/0", "https://b.org/1"),
        ("https://a.org/p/1", "https://a.org/2?a=1&b=2"),
        ("https://a.org/p/2", "https://a.org/3/"),
        ("https://a.org/3/", "https://a.org/3"),
    }


def test_components_match_a_plain_search(spark):
    random.seed(8)
    edges = [(random.randrange(300), random.randrange(300)) for _ in range(170)] + [(400, k) for k in range(401, 480)] + [(k, k + 1) for k in range(600, 640)]
    label = {n: n for e in edges for n in e}
    for _ in range(60):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {n: c for n, c in label.items() if n != c}
