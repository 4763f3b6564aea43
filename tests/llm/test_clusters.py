import hashlib
import math
import random

from tessera.llm.centroid_clusters import integer_clusters

SCHEMA = "label int, vec_id bigint, embedding array<float>, cluster string"


def plain_clusters(vectors, k, dims, rounds, seed, scale):
    """The same clustering, one vector at a time."""
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors
             if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in whole:
            groups.setdefault(near(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    rows = [(i, near(v)[1], near(v)[0]) for i, v in whole]
    per = {}
    for _, c, d in rows:
        per[c] = per.get(c, 0) + d
    return sorted((i, c, d, per[c], sum(per.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for i, c, d in rows)


def test_clusters_equal_a_plain_version(spark):
    draw = random.Random(5)
    numbers = [[round(draw.gauss(c % 3, 0.4) * 64) / 64 for _ in range(4)] for c in range(120)]
    odd = [None, [], [1.0, 2.0], [1.0, None, 0.0, 0.0], [1.0, float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0]]
    rows = list(enumerate(numbers + odd + numbers[:7])) + [(3, numbers[3])]
    df = spark.createDataFrame([(None, i, v, "x") for i, v in rows], SCHEMA)
    for k, rounds in ((5, 4), (200, 2), (1, 3)):
        found = integer_clusters(df, clusters=k, dimensions=4, rounds=rounds)
        assert sorted(map(tuple, found.collect())) == plain_clusters(rows, k, 4, rounds, 3, 1024)


def test_vectors_beyond_the_range_and_empty_tables(spark):
    df = spark.createDataFrame([(1, 1, [3e38] * 4, ""), (1, None, [0.5] * 4, "")], SCHEMA)
    assert [(r.vec_id, r.distance) for r in integer_clusters(df, dimensions=4).collect()] == [(None, 0)]
    empty = integer_clusters(df.limit(0), dimensions=4)
    assert empty.count() == 0 and empty.columns[:3] == ["vec_id", "cluster", "distance"]
