"""Review preparation: lemmas against a plain-Python derivation, sampling bounds."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.text import ENGLISH_STOP_WORDS
from tessera.plans import reviews


def test_lemmas_match_plain_python(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = reviews.lemmatize_reviews(spark, d).collect()
    lex = pd.read_parquet(os.path.join(d, "word_lexicon.parquet"))
    first = lex.sort_values("tag").groupby("token").first()
    classes = {"J": "adjective", "N": "noun", "V": "verb", "R": "adverb"}
    stops = set(ENGLISH_STOP_WORDS)
    for row in got[:300]:
        for tok, cls, lem in zip(row["tokens"], row["word_classes"], row["lemmas"]):
            assert tok not in stops and tok.strip() == tok and tok
            if tok in first.index:
                assert lem == first.loc[tok, "lemma"]
                assert cls == classes.get(first.loc[tok, "tag"][0], "noun")
            else:
                assert (lem, cls) == (tok, "noun")


def test_empty_lexicon_keeps_tokens(spark):
    df = spark.createDataFrame([(["a", "b"],)], "tokens array<string>")
    empty = spark.createDataFrame([], "token string, tag string, lemma string")
    r = reviews.add_lemmas(df, empty).first()
    assert r["lemmas"] == ["a", "b"] and r["word_classes"] == ["noun", "noun"]


def _bound(p, n):
    return 4 * math.sqrt(p * (1 - p) * n) + 1


def test_rebalance_within_bound(spark, small_dir):
    rows = reviews.review_rows(spark, small_dir)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    out = {r["label"]: r["count"] for r in reviews.rebalance_reviews(spark, small_dir).groupBy("label").count().collect()}
    major = max(counts, key=counts.get)
    minor = min(counts, key=counts.get)
    p = min(1.0, 2 * counts[minor] / counts[major])
    assert out[minor] == counts[minor]
    assert abs(out[major] - p * counts[major]) <= _bound(p, counts[major])


def test_split_is_repeatable_and_complete(spark, small_dir):
    a = reviews.split_reviews(spark, small_dir)
    b = reviews.split_reviews(spark, small_dir)
    n = a.count()
    assert a.count() == reviews.review_rows(spark, small_dir).count()
    train = a.where(F.col("split") == "train").count()
    assert abs(train - 0.7 * n) <= _bound(0.7, n)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_sample_bounds(spark, small_dir):
    n = reviews.load_table(spark, small_dir, "review_meta").count()
    got = reviews.sample_reviews(spark, small_dir, fraction=0.3, seed=5).count()
    assert abs(got - 0.3 * n) <= _bound(0.3, n)
    assert reviews.sample_reviews(spark, small_dir, fraction=0.0).count() == 0
    assert reviews.sample_reviews(spark, small_dir, fraction=1.0).count() == n


def test_prepare_keeps_the_rebalanced_rows(spark, small_dir):
    prepared = reviews.prepare_reviews(spark, small_dir)
    assert prepared.columns == ["user_id", "prod_id", "date", "label", "tokens", "lemmas"]
    key = ["user_id", "prod_id", "date", "label"]
    got = sorted(map(tuple, prepared.select(*key).collect()))
    want = sorted(map(tuple, reviews.rebalance_reviews(spark, small_dir).select(*key).collect()))
    assert got == want
    assert all(len(r.tokens) == len(r.lemmas) for r in prepared.collect())


def test_split_does_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, reviews.split_reviews(spark, small_dir).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(map(tuple, reviews.split_reviews(spark, small_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_joined_lexicon_gives_the_same_lemmas(spark):
    rows = [(1, ["ran", "home", "ran"]), (2, []), (3, None), (4, ["quickly", "xyz"]), (4, ["quickly", "xyz"])]
    df = spark.createDataFrame(rows, "id long, tokens array<string>")
    lexicon = spark.createDataFrame([("ran", "VBD", "run"), ("home", "NN", None), ("home", "RB", "home"), ("quickly", "RB", "quick"),
                                     (None, "NN", "nothing"), ("odd", None, "odd")], "token string, tag string, lemma string")
    shipped, joined = (sorted(map(str, reviews.add_lemmas(df, lexicon, shipped_entries=n).collect())) for n in (100, 1))
    assert joined == shipped and "run" in joined[0]


def test_lexicon_above_the_shipped_size(spark):
    lexicon = spark.range(120_000).selectExpr("concat('word', id) AS token", "'VB' AS tag", "concat('lemma', id) AS lemma")
    df = spark.createDataFrame([(["word119999", "other"],)], "tokens array<string>")
    got = reviews.add_lemmas(df, lexicon).first()
    assert got.lemmas == ["lemma119999", "other"] and got.word_classes == ["verb", "noun"]
