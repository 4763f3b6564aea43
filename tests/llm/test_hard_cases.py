"""Long, repeated and growing inputs that once stopped a job or lost text."""

import random
import re
import time

from pyspark.sql import functions as F

from tessera.llm import line_dedup, ngram_join, substring_dedup

# The patterns of personal data as plainly as they can be written.
PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]


def test_one_of_two_equal_rows_keeps_its_text(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text + " end")], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_removed) for r in substring_dedup.remove_repeated_passages(docs).collect())
    assert found == [(1, 0), (2, 50)]


def test_filters_grow_with_the_blocked_keys(spark):
    keys = spark.range(1, 6001).select(F.col("id"), (F.col("id") * 7_919_000_000_003).alias("key"))
    blocking = lambda n: keys.select("key", F.when(F.col("id") <= n, 10).otherwise(1).cast("long").alias("n_docs"))
    filters = line_dedup.build_filters(blocking(1000)).checkpoint()
    every = keys.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    for before, after in ((1000, 6000), (6000, 500)):
        filters = line_dedup.update_filters(filters, blocking(before), blocking(after)).checkpoint()
        assert line_dedup.blocked_lines(every, blocking(after), filters).first().blocked == [i < after for i in range(6000)]


def test_components_of_links_in_one_slice_and_in_many(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(0, 300) if i % 60]
    links = [draw.choice([pair, pair[::-1]]) for pair in chain + [(5, 5), (3, 4), (900, 700), (800, 700)]]
    draw.shuffle(links)
    df = spark.createDataFrame(links, "a long, b long").repartition(7)
    want = {i: (i - 1) // 60 * 60 + 1 for i in range(1, 301)} | {900: 700, 800: 700, 700: 700}
    for size in (500_000, 50):
        assert dict(map(tuple, ngram_join.component_labels(df, size).collect())) == want
    labels = ngram_join.component_labels(df)
    assert dict(map(tuple, ngram_join.component_labels(labels.union(spark.createDataFrame([(900, 1)], "a long, b long"))).collect()))[900] == 1
    assert ngram_join.component_labels(df.limit(0)).count() == 0
