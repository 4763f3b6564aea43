"""Similar documents and reviewer behaviour against brute force."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from tessera.plans.reviewers import distort_ratings, profile_reviewers, text_similarity


def test_reviewer_profiles(spark):
    # Reviews made up for the test.
    meta = [(1, 7, 5, 1, "d1"), (1, 7, 5, 1, "d1"), (1, 8, 1, -1, "d1"), (1, 9, None, 1, None), (2, 7, 2, 1, "d2"), (3, 7, None, None, None), (2, 7, 4, 1, "d3")]
    texts = [(1, 7, "d1", "good good food"), (1, 8, "d1", "Good food!"), (1, 8, "d1", "Good food!"), (1, 9, "d4", " ... "), (1, 9, "d5", None),
             (2, 7, "d2", "good food"), (2, 7, "d3", "bad room"), (2, 8, "d3", "bad food"), (3, 7, "d1", "lonely")]
    got = {r.user_id: r for r in profile_reviewers(
        spark.createDataFrame(meta, "user_id long, prod_id long, rating int, label int, date string"),
        spark.createDataFrame(texts, "user_id long, prod_id long, date string, review string")).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].reviews, got[1].busiest_day, got[1].positive_share, got[1].negative_share) == (3, 2, 0.5, 0.5)
    assert got[1].rating_deviation == pytest.approx((5 - 11 / 3) / 2)
    assert got[1].text_similarity == pytest.approx(0.948683, abs=1e-6)
    vectors = [Counter(t.split()) for t in ("good food", "bad room", "bad food")]
    pairs = [sum(a[t] * b[t] for t in a) / 2 for a, b in combinations(vectors, 2)]
    assert got[2].text_similarity == pytest.approx(sum(pairs) / 3)
    assert tuple(got[3])[1:] == (1, 0, None, None, None, None)


def test_rating_distortion(spark):
    rows = [(1, 5, -1), (1, 5, -1), (1, 2, 1), (2, 3, 1), (3, 4, 1), (3, 4, 1), (4, 5, -1), (5, None, 1), (6, 3, None)]
    got = {r.prod_id: tuple(r)[1:] for r in distort_ratings(spark.createDataFrame(rows, "prod_id long, rating int, label int")).collect()}
    assert got == {1: (3, 2, 4.0, 2.0, 2.0, 2, 3), 2: (1, 0, 3.0, 3.0, 0.0, 4, 2), 3: (2, 0, 4.0, 4.0, 0.0, 2, 1), 4: (1, 1, 5.0, None, None, 1, None)}


def test_tokens_are_counted_where_their_texts_are(spark, capsys):
    texts = spark.createDataFrame([(1, 7, "d1", "good food")], "user_id long, prod_id long, date string, review string")
    text_similarity(texts.repartition("user_id", "prod_id", "date")).explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert moved and not any("text_key" in line for line in moved)
