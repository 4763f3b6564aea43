"""Topic mixtures of short vectors."""

import time

import numpy as np
import pytest

from tessera.operators import mixtures


def test_topics_are_told_apart(spark):
    # Made-up counts: places 0 to 2 belong to one topic, 3 to 5 to the other.
    draw = np.random.default_rng(4)
    rows = [([*map(float, draw.poisson(6, 3)), 0.0, 0.0, 0.0] if i % 2 else [0.0, 0.0, 0.0, *map(float, draw.poisson(6, 3))],) for i in range(200)] + [([0.0] * 6,), ([0.0] * 6,)]
    df = spark.createDataFrame(rows, "v array<double>")
    found = [r[0] for r in df.select(mixtures.topic_shares(df.v, mixtures.fit_topics(df, 2, 10, 1))).collect()]
    assert all(sum(x) == pytest.approx(1) for x in found)
    assert {int(np.argmax(x)) for x in found[0:200:2]} != {int(np.argmax(x)) for x in found[1:200:2]}
    assert min(max(x) for x in found[:200]) > 0.9 and found[200] == found[201] == pytest.approx([0.5, 0.5])


def test_many_documents_are_worked_on_at_once():
    counts = np.random.default_rng(5).poisson(1.0, (50_000, 20)).astype(float)
    topics = mixtures._expected(np.random.default_rng(6).gamma(100, 0.01, (10, 20)))
    began = time.process_time()
    found = mixtures._mixtures(counts, topics)
    assert time.process_time() - began < 30
    assert np.allclose(found[:50], mixtures._mixtures(counts[:50], topics))
