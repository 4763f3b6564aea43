"""Communities, transfer shares, suggestions and split hubs against brute force."""

import random
from collections import Counter, deque

import pytest
from tessera.operators.communities import communities
from tessera.operators.shortest_paths import betweenness


def frame(spark, pairs, kind="bigint"):
    return spark.createDataFrame(pairs, f"src {kind}, dst {kind}")


def modularity(pairs, community):
    links = {frozenset(p) for p in pairs if p[0] != p[1]}
    inside, degree = Counter(), Counter()
    for a, b in map(tuple, links):
        degree[community[a]] += 1
        degree[community[b]] += 1
        inside[community[a]] += community[a] == community[b]
    return sum(inside[c] / len(links) - (degree[c] / 2 / len(links)) ** 2 for c in degree)


def test_communities_find_planted_circles(spark):
    draw = random.Random(8)
    circle = {i: i % 6 for i in range(90)}
    pairs = [(a, b) for a in range(90) for b in range(90) if draw.random() < (0.4 if circle[a] == circle[b] else 0.01)]
    pairs += [(a, 3) for a in range(0, 90, 2)] + [(5, 5), (200, 201), (300, 300)] + pairs[:20]
    for hub_rows in (1_000_000, 10):
        found = {r.id: r.community for r in communities(frame(spark, pairs), hub_rows=hub_rows).collect()}
        assert set(found) == {x for p in pairs for x in p}
        assert modularity(pairs, found) >= 0.95 * modularity(pairs, circle | {200: 200, 201: 200, 300: 300})
        assert found[200] == found[201] == 200 and found[300] == 300
        assert all(min(i for i in found if found[i] == c) == c for c in set(found.values()))
    assert communities(frame(spark, [(1, 1)])).collect() == [(1, 1)]
    assert communities(frame(spark, [])).count() == 0


def plain_betweenness(pairs):
    nodes = {x for p in pairs for x in p if x is not None}
    out = {n: {b for a, b in pairs if a == n and b not in (None, n)} for n in nodes}
    share = dict.fromkeys(nodes, 0.0)
    for s in nodes:
        distance, paths, order, queue = {s: 0}, Counter({s: 1}), [], deque([s])
        while queue:
            order.append(u := queue.popleft())
            for v in out[u]:
                if v not in distance:
                    distance[v] = distance[u] + 1
                    queue.append(v)
                if distance[v] == distance[u] + 1:
                    paths[v] += paths[u]
        beyond = Counter()
        for u in reversed(order):
            beyond[u] = sum(paths[u] / paths[v] * (1 + beyond[v]) for v in out[u] if distance[v] == distance[u] + 1)
            share[u] += beyond[u] if u != s else 0
    return share


def test_transfer_shares(spark):
    known = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "D"), ("C", "D"), ("D", "E"), ("E", "A")]
    got = {r.id: r.betweenness for r in betweenness(frame(spark, known, "string")).collect()}
    assert got == pytest.approx({"A": 7, "B": 1.5, "C": 1.5, "D": 7, "E": 7})
    draw = random.Random(9)
    pairs = [(str(draw.randrange(25)), str(draw.randrange(25) if draw.random() < 0.7 else 3)) for _ in range(60)] + [(None, "x"), ("y", None), ("z", "z")]
    got = {r.id: r.betweenness for r in betweenness(frame(spark, pairs, "string")).collect()}
    assert got == pytest.approx(plain_betweenness(pairs))
