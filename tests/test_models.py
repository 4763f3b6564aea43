"""Invariants of the fitted outputs: clusters, topic mixtures, topics, tuned models."""

import pytest

from tessera.plans import reviews, topics, tweets


def test_discover_topics_laws(spark, small_dir):
    result = topics.discover_topics(spark, small_dir).collect()
    vocab = {r["term"] for r in topics.book_vocabulary(spark, small_dir).collect()}
    by_topic = {}
    for r in result:
        by_topic.setdefault(r["topic"], []).append(r)
    assert sorted(by_topic) == [0, 1, 2, 3, 4]
    for rows in by_topic.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11))
        weights = [r["weight"] for r in rows]
        assert all(0 < w <= 1 for w in weights) and sum(weights) <= 1 + 1e-9
        assert weights == sorted(weights, reverse=True)
        assert len({r["term"] for r in rows}) == 10 and {r["term"] for r in rows} <= vocab


def test_tweet_grid_and_predictions(spark, small_dir):
    grid = tweets.tweet_grid_search(spark, small_dir).collect()
    assert len(grid) == 6 and sum(r["best"] for r in grid) == 1
    best = [r for r in grid if r["best"]][0]
    assert best["avg_f1"] == max(r["avg_f1"] for r in grid)
    preds = tweets.tweet_predictions(spark, small_dir).collect()
    for r in preds:
        assert sum(r["probability"]) == pytest.approx(1.0, abs=1e-9)
        assert r["prediction"] == max(range(len(r["probability"])), key=lambda i: r["probability"][i])


def test_classify_tweets_report_laws(spark, small_dir):
    import tempfile
    out = tempfile.mkdtemp(prefix="tessera-tweets-")
    report = {(r.metric, r["class"]): r.value for r in
              tweets.classify_tweets_df(tweets.load_table(spark, small_dir, "airline_tweets"),
                                        out + "/job").collect()}
    assert all(0 <= v <= 1 for v in report.values())
    assert report[("weighted_recall", "all")] == pytest.approx(report[("accuracy", "all")])
    classes = {c for m, c in report if m == "precision"}
    assert classes and all((m, c) in report for c in classes for m in ("recall", "false_positive_rate", "f1"))
