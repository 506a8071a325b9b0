"""Graph algorithms against brute-force versions on small made-up graphs and on sample tables."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, deque

import numpy as np
import pytest

from duetto.operators import algorithms as algo
from duetto.operators import communities, graph
from duetto.operators.communities import modularity_communities
from duetto.plans import analytics, base
from duetto.sources.tables import Tables

# Made-up graph: a triangle with a tail (a-b-c-a, c-d), a separate pair (e-f), and a square (g-h-i-j).
EDGES = [("a", "b", 2), ("b", "c", 1), ("a", "c", 3), ("c", "d", 1), ("e", "f", 5), ("g", "h", 1), ("h", "i", 1), ("i", "j", 1), ("g", "j", 1)]


def _edges(spark, graph_id=None):
    if graph_id is None:
        return spark.createDataFrame(EDGES, "a string, b string, weight long")
    return spark.createDataFrame([(graph_id, *e) for e in EDGES], "graph_id long, a string, b string, weight long")


def _adj(edges):
    adj: dict[str, set[str]] = {}
    for a, b, *_ in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    return adj


def _components(edges):
    adj, seen, out = _adj(edges), set(), {}
    for v in sorted(adj):
        if v in seen:
            continue
        comp, queue = [], deque([v])
        seen.add(v)
        while queue:
            u = queue.popleft()
            comp.append(u)
            for w in adj[u] - seen:
                seen.add(w)
                queue.append(w)
        for u in comp:
            out[u] = (min(comp), len(comp))
    return out


def _bfs(edges, source):
    adj, dist, queue = _adj(edges), {source: 0}, deque([source])
    while queue:
        u = queue.popleft()
        for w in adj.get(u, ()):
            if w not in dist:
                dist[w] = dist[u] + 1
                queue.append(w)
    return dist


def _cores(edges, nodes):
    adj = {v: set(n) for v, n in _adj(edges).items()}
    core = {v: 0 for v in nodes}
    k = 0
    remaining = {v: set(adj.get(v, ())) for v in nodes}
    while remaining:
        k = min(len(n) for n in remaining.values()) if remaining else 0
        peel = [v for v, n in remaining.items() if len(n) <= k]
        while peel:
            v = peel.pop()
            if v not in remaining:
                continue
            core[v] = max(k, 0) if len(remaining[v]) <= k else core[v]
            for w in remaining.pop(v):
                if w in remaining:
                    remaining[w].discard(v)
                    if len(remaining[w]) <= k:
                        peel.append(w)
    return core


def test_components_match_brute_force(spark):
    got = {r.artist_id: (r.component, r.size) for r in algo.connected_components(_edges(spark)).collect()}
    assert got == _components(EDGES)


def test_hop_distances_match_bfs(spark):
    got = {r.artist_id: r.hops for r in algo.hop_distances(_edges(spark), "d").collect()}
    assert got == _bfs(EDGES, "d")


def test_core_numbers_match_peeling(spark):
    nodes = sorted(_adj(EDGES)) + ["lonely"]
    entities = spark.createDataFrame([(1, v, i) for i, v in enumerate(nodes)], "graph_id long, id string, idx int")
    got = {nodes[r.idx]: r.core for r in algo.core_numbers(entities, _edges(spark, 1)).collect()}
    assert got == _cores(EDGES, nodes)


def test_triangles_match_brute_force(spark):
    nodes = sorted(_adj(EDGES))
    entities = spark.createDataFrame([(1, v, i) for i, v in enumerate(nodes)], "graph_id long, id string, idx int")
    got = {nodes[r.idx]: (r.triangles, r.clustering) for r in graph.triangle_counts(entities, _edges(spark, 1)).collect()}
    adj = _adj(EDGES)
    for v in nodes:
        pairs = [(x, y) for x, y in itertools.combinations(sorted(adj[v]), 2) if y in adj[x]]
        d = len(adj[v])
        assert got[v][0] == len(pairs)
        assert got[v][1] == (None if d < 2 else pytest.approx(len(pairs) / (d * (d - 1) / 2)))


def test_pagerank_is_the_fixed_point(spark):
    nodes = sorted(_adj(EDGES)) + ["lonely"]
    entities = spark.createDataFrame([(1, v, i) for i, v in enumerate(nodes)], "graph_id long, id string, idx int")
    rank = {r.id: r.rank for r in algo.roster_pagerank(entities, _edges(spark, 1)).collect()}
    n = len(nodes)
    w = {v: {} for v in nodes}
    for a, b, x in EDGES:
        w[a][b] = w[b][a] = x
    s = {v: sum(w[v].values()) for v in nodes}
    dangling = sum(rank[u] for u in nodes if s[u] == 0)
    for v in nodes:
        expected = (1 - 0.85) / n + 0.85 * (sum(rank[u] * w[u][v] / s[u] for u in w[v]) + dangling / n)
        assert rank[v] == pytest.approx(expected, abs=1e-12)
    assert sum(rank.values()) == pytest.approx(1.0)


def _modularity(edges, community):
    total, inside, strength = 0, 0, {}
    for a, b, w in edges:
        total += 2 * w
        inside += 2 * w * (community[a] == community[b])
        for end in (a, b):
            strength[community[end]] = strength.get(community[end], 0) + w
    return inside / total - sum((s / total) ** 2 for s in strength.values())


def test_communities_keep_components_apart(spark):
    found = modularity_communities(_edges(spark)).collect()
    communities = {r.artist_id: r.community for r in found}
    comps = _components(EDGES)
    for a, b in itertools.combinations(communities, 2):
        if communities[a] == communities[b]:
            assert comps[a][0] == comps[b][0]
    sizes = Counter(communities.values())
    assert all(r.size == sizes[r.community] for r in found) and communities.keys() == comps.keys()


def test_planted_communities_are_found_in_a_connected_graph(spark):
    """Made-up groups of ten whose members work together; each group has one link to the next."""
    rng = random.Random(1)
    groups = [[f"{g}-{i}" for i in range(10)] for g in range(4)]
    edges = [(a, b, rng.randint(1, 3)) for group in groups for a, b in itertools.combinations(group, 2) if rng.random() < 0.8]
    edges += [(groups[g][0], groups[(g + 1) % 4][1], 2) for g in range(4)]
    found = modularity_communities(spark.createDataFrame(edges, "a string, b string, weight long")).collect()
    members = {}
    for r in found:
        members.setdefault(r.community, set()).add(r.artist_id)
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, groups))


def test_community_rounds_move_numbers_instead_of_ids(spark, monkeypatch):
    stored = {}
    saved = communities.saved
    monkeypatch.setattr(communities, "saved", lambda df, name: stored.update({name: df.schema.simpleString()}) or saved(df, name))
    edges = spark.createDataFrame([("a", "b", 3), ("b", "c", 1), ("c", "d", 3)], "a string, b string, weight long")
    communities.modularity_communities(edges).collect()
    assert "community-links" in stored and not any("string" in columns for columns in stored.values())


def test_no_links_have_no_communities(spark):
    assert modularity_communities(_edges(spark).limit(0)).collect() == []


@pytest.fixture(scope="module")
def sf001_edges(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return folder, [tuple(r) for r in base.global_edges(Tables(spark, folder)).collect()]


def test_components_on_sample_tables(spark, sf001_edges):
    folder, edges = sf001_edges
    got = {r.artist_id: (r.component, r.size) for r in analytics.collaboration_components(spark, folder).collect()}
    assert got == _components(edges)


def test_communities_of_sample_tables(spark, sf001_edges):
    """Several communities, with more weight inside than one community or the artists alone have."""
    folder, edges = sf001_edges
    community = {r.artist_id: r.community for r in analytics.community_labels(spark, folder).collect()}
    assert community.keys() == _adj(edges).keys() and len(set(community.values())) > 1
    assert _modularity(edges, community) > 0.05


def test_separation_on_sample_tables(spark, sf001_edges):
    folder, edges = sf001_edges
    pages = Tables(spark, folder).catalog_pages.groupBy("owner_id").count().collect()
    top = max(r["count"] for r in pages)
    source = min(r.owner_id for r in pages if r["count"] == top)
    got = {r.artist_id: r.hops for r in analytics.separation_degrees(spark, folder).collect()}
    assert got == _bfs(edges, source)


def test_pagerank_solves_each_roster(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = Tables(spark, folder)
    entities = base.roster_entities(t)
    edges = base.roster_edges(t, entities).collect()
    ranks = analytics.roster_pagerank(spark, folder).collect()
    by_graph: dict[int, dict[str, float]] = {}
    for r in ranks:
        by_graph.setdefault(r.graph_id, {})[r.id] = r.rank
    for g, rank in by_graph.items():
        nodes = sorted(rank)
        n = len(nodes)
        w = np.zeros((n, n))
        for e in edges:
            if e.graph_id == g:
                i, j = nodes.index(e.a), nodes.index(e.b)
                w[i, j] = w[j, i] = e.weight
        r = np.full(n, 1 / n)
        for _ in range(500):
            s = w.sum(axis=1)
            spread = np.array([sum(r[u] * w[u, v] / s[u] for u in range(n) if s[u] > 0) for v in range(n)])
            r = (1 - 0.85) / n + 0.85 * (spread + sum(r[u] for u in range(n) if s[u] == 0) / n)
        assert np.allclose([rank[v] for v in nodes], r, atol=1e-9)


def test_components_of_a_long_chain(spark):
    """Sixty nodes in a row, in shuffled order, beside a pair."""
    order = [(i * 37) % 60 for i in range(60)]
    links = [(order[i], order[i + 1]) for i in range(59)] + [(100, 101)]
    found = algo.link_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(60)}, 100: 100, 101: 100}
