"""Graph operators on small known graphs, against brute-force definitions."""

import itertools
import random
from collections import deque

import pytest

from ledgerlens.operators import graph


def _brute_betweenness(edges):
    """Betweenness of every node by counting shortest paths between all
    ordered pairs, divided by (n - 1)(n - 2)."""
    adj = {}
    for u, v in edges:
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    nodes = sorted(adj)

    def bfs(s):
        dist, sigma = {s: 0}, {s: 1}
        q = deque([s])
        while q:
            x = q.popleft()
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    sigma[y] = 0
                    q.append(y)
                if dist[y] == dist[x] + 1:
                    sigma[y] += sigma[x]
        return dist, sigma

    info = {s: bfs(s) for s in nodes}
    n = len(nodes)
    out = {}
    for v in nodes:
        total = 0.0
        for s, t in itertools.permutations(nodes, 2):
            if v in (s, t):
                continue
            ds, ss = info[s]
            dv, sv = info[v]
            if t in ds and v in ds and t in dv and ds[v] + dv[t] == ds[t]:
                total += ss[v] * sv[t] / ss[t]
        out[v] = total / ((n - 1) * (n - 2))
    return out


def test_betweenness_with_every_source_is_exact(spark):
    # a made-up buyer-supplier graph: two buyers sharing suppliers, one buyer alone
    pairs = [("B1", "S1"), ("B1", "S2"), ("B2", "S2"), ("B2", "S3"), ("B3", "S3"), ("B3", "S4"), ("B1", "S5")]
    edges = spark.createDataFrame(pairs, "entity_norm string, supplier_norm string")
    got = {
        (r.node_type, r.node): r.betweenness
        for r in graph.betweenness(edges, k=1000, seed=1).collect()
    }
    want = _brute_betweenness([(f"entity:{a}", f"supplier:{b}") for a, b in pairs])
    assert len(got) == len(want)
    for key, value in want.items():
        kind, name = key.split(":", 1)
        assert got[(kind, name)] == pytest.approx(value, abs=1e-12)


def test_betweenness_of_more_searches_than_fit_a_row(spark, monkeypatch):
    monkeypatch.setattr(graph, "SEARCHES", 4)
    rng = random.Random(3)
    pairs = sorted({(f"B{rng.randrange(9)}", f"S{rng.randrange(30)}") for _ in range(45)})
    got = graph.betweenness(spark.createDataFrame(pairs, "entity_norm string, supplier_norm string")).collect()
    want = _brute_betweenness([(f"entity:{a}", f"supplier:{b}") for a, b in pairs])
    assert {f"{r.node_type}:{r.node}": r.betweenness for r in got} == pytest.approx(want, abs=1e-12)


def test_a_long_chain_takes_many_rounds(spark, monkeypatch):
    """Falling weights let only the heaviest tie merge in each round, as large graphs do."""
    rounds = []
    keep = graph.store_new
    monkeypatch.setattr(graph, "store_new", lambda df, name: (rounds.append(name), keep(df, name))[1])
    links = [(f"n{i:02d}", f"n{i + 1:02d}", 2 ** (30 - i)) for i in range(15)] + [("m0", "m1", 2**31)]
    found = graph.detect_communities(spark.createDataFrame(links, "supplier_a string, supplier_b string, weight long"))
    assert found.count() == 18
    assert rounds.count("community-merges") >= 12


def test_two_cliques_form_two_communities(spark):
    a = [f"A{i}" for i in range(5)]
    b = [f"B{i}" for i in range(5)]
    rows = [(x, y, 3) for grp in (a, b) for x, y in itertools.combinations(grp, 2)]
    rows.append(("A0", "B0", 1))  # one weak bridge
    edges = spark.createDataFrame(rows, "supplier_a string, supplier_b string, weight long")
    comm = graph.detect_communities(edges)
    groups = {}
    for r in comm.collect():
        groups.setdefault(r.community_id, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [sorted(a), sorted(b)]
    assert {r.community_size for r in comm.collect()} == {5}

    q = graph.modularity(edges, comm).first()
    m = sum(w for _, _, w in rows)
    deg = {}
    for x, y, w in rows:
        deg[x] = deg.get(x, 0) + w
        deg[y] = deg.get(y, 0) + w
    want = 0.0
    for grp in (a, b):
        inside = sum(w for x, y, w in rows if x in grp and y in grp)
        d = sum(deg[v] for v in grp)
        want += inside / m - (d / (2 * m)) ** 2
    assert q.modularity == pytest.approx(want, abs=1e-12)
    assert q.n_communities == 2


def test_no_edges_gives_no_communities(spark):
    edges = spark.createDataFrame([], "supplier_a string, supplier_b string, weight long")
    assert graph.detect_communities(edges).count() == 0


def test_a_hub_does_not_swallow_tied_pairs(spark):
    """101 strongly tied pairs, one of which is linked to all others, stay apart."""
    tied = [(f"a{k:03d}", f"b{k:03d}", 10) for k in range(101)]
    spokes = [("a000", f"a{k:03d}", 1) for k in range(1, 101)]
    edges = spark.createDataFrame(tied + spokes, "supplier_a string, supplier_b string, weight long")
    found = graph.detect_communities(edges)
    pairs = spark.createDataFrame(
        [(n, k) for k in range(101) for n in (f"a{k:03d}", f"b{k:03d}")], "node string, community_id int"
    )
    assert graph.modularity(edges, found).first().modularity >= graph.modularity(edges, pairs).first().modularity
