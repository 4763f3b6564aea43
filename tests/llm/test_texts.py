"""Quality rules, benchmark leaks, packing, personal data, page text and the whole pipeline."""

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import decontamination, html_extraction, packing, quality_rules

PROSE = " ".join(f"word{i}" for i in range(80))


def test_statistics_and_learned_rules(spark):
    rows = [(i, (PROSE.replace(" ", "$$ ") if i % 3 == 0 else PROSE) + f" n{i}") for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "a b c a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(250)] + [(251, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.judge(docs, labels).collect()}
    assert all(got[i].kept == (i % 3 > 0) for i in range(300))
    assert (got[901].n_words, got[901].n_repeat_words, got[901].base_failed) == (6, 6, True)
    assert (got[900].n_words, got[900].word_chars, got[900].kept) == (0, 0, False)


def test_rules_are_learned_from_few_bad_documents(spark):
    words = PROSE.split()
    rows = [(i, " ".join(w + "#" * (i % 20 == 0 and k % (i // 20 % 4 + 1) == 0) for k, w in enumerate(words)) + f" n{i}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 20 > 0)) for i in range(600)], "doc_id long, quality int")
    assert {r.doc_id for r in quality_rules.judge(docs, labels).where("NOT kept").collect()} == set(range(0, 600, 20))


def test_leaks_are_found_in_place(spark):
    item = " ".join(f"Item{i}" for i in range(30))
    near = item.replace("Item29", "other")
    docs = spark.createDataFrame([(1, f"{PROSE} {item} end"), (2, f"{near} {PROSE}"), (3, PROSE), (4, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.at_word) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {1: (7, 80), 2: (7, 0)}


def test_packing_keeps_every_token_once(spark):
    docs = spark.createDataFrame([(i, "x" * (i * 37 % 5000)) for i in range(400)] + [(1000, "é" * 20_000), (1001, None)], "doc_id long, text string")
    places = Counter()
    for r in packing.pack_documents(docs).collect():
        assert r.used == sum(p.length for p in r.pieces) <= r.capacity
        assert r.capacity == min(c for c in packing.CAPACITIES if c >= r.used)
        for p in r.pieces:
            places[p.doc_id] += p.length
    assert places == Counter({i: i * 37 % 5000 for i in range(400) if i * 37 % 5000} | {1000: 40_000})


def test_page_text_leaves_out_the_rest(spark):
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a href=1>Home</a></nav><article><h1>Tom &amp; Ann</h1>"
            "<p>They  went\nhome <b>early</b> that day.<p>It rained.</article><div class=comments><p>Nice story, thank you.</p></div>"
            "<footer>&copy; Site</footer></body></html>")
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in html_extraction.extract_text(pages).collect()}
    assert got == {1: "Tom & Ann\nThey went home early that day.\nIt rained.", 2: "", 3: ""}


def test_pipeline_keeps_columns_and_ends_in_sequences(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert docs.columns == columns
        docs = stage(spark, docs, small_dir).checkpoint()
    assert 0 < docs.count()
    assert corpus_pipeline.sequences(spark, docs, small_dir).count() > 0


def test_a_text_with_many_copies_outlives_line_dedup(spark, small_dir):
    rows = [(i, "first line of a copy\nits second line") for i in range(12)] + [(20 + i, f"shared footer\nown line {i} of a text") for i in range(10)]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.without_common_lines(spark, docs, small_dir).collect()}
    assert got == {i: rows[0][1] for i in range(12)} | {20 + i: f"own line {i} of a text" for i in range(10)}


def test_one_of_many_near_copies_stays_whole(spark, small_dir):
    lines = [" ".join(f"word{i}x{j}" for j in range(9)) for i in range(19)]
    rows = [(i, "\n".join([*lines, f"last line {i}"]), 0, "x", 5) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, row_key string, n_lines int")
    for stage in (corpus_pipeline.without_common_lines, corpus_pipeline.one_of_each_group):
        docs = stage(spark, docs, small_dir).checkpoint()
    assert [tuple(r) for r in docs.collect()] == [(0, rows[0][1], len(rows[0][1]), "x", 5)]


def test_near_copies_of_repeated_and_templated_items_are_found(spark):
    item = [f"item{i}" for i in range(50)]
    templated = [[f"ask{i}" for i in range(40)] + [f"{name}{i}" for i in range(10)] for name in ("red", "blue", "green")]
    changed = lambda words, at: " ".join(words[:at] + ["other"] + words[at + 1:])
    docs = spark.createDataFrame([(1, f"{PROSE} {changed(item, 25)}"), (2, f"{changed(templated[0], 20)} {PROSE}"), (3, PROSE)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate([item, item, *templated])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(got) == {(1, 0), (1, 1), (2, 2)}
    assert all(abs(similarity - 41 / 51) < 1e-9 for similarity in got.values())


def test_documents_without_id_and_repeated_rows(spark, small_dir):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "blue", "green", "grey")]
    leak = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).where("size(split(text, ' ')) > 20").first().text
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[1]), (5, texts[2]), (5, texts[2]), (5, texts[3]), (None, leak)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(None, texts[0]), (3, texts[1]), (5, texts[2]), (5, texts[3])}
    found = corpus_pipeline.one_of_each_group(spark, docs, small_dir).checkpoint()
    assert Counter(map(tuple, found.collect())) == Counter(kept | {(None, leak)})
    assert set(map(tuple, corpus_pipeline.without_benchmarks(spark, found, small_dir).collect())) == kept
    lines = corpus_pipeline.without_common_lines(spark, docs.withColumn("n_chars", F.lit(0)), small_dir)
    assert Counter((r.doc_id, r.text) for r in lines.collect()) == Counter(set(rows))


def test_sequences_hold_their_text(spark, small_dir):
    rows = [(1, "é" * 10_000), (None, "no id"), (2, "one text"), (2, "another under its id"), (3, None)]
    found = {}
    for r in corpus_pipeline.sequences(spark, spark.createDataFrame(rows, "doc_id long, text string"), small_dir).collect():
        assert r.used == sum(len(p.bytes) for p in r.pieces)
        for p in r.pieces:
            assert len(p.bytes) == p.length
            found.setdefault(p.doc_id, []).append((p.start, bytes(p.bytes)))
    assert b"".join(part for _, part in sorted(found[1])).decode() == rows[0][1]
    assert found[None] == [(0, b"no id")] and sorted(found[2]) == [(0, b"another under its id"), (0, b"one text")] and 3 not in found


def test_runs_of_a_long_text_are_not_mistaken_for_each_other(spark):
    # The hashes of the runs "a1142262 b c" and "a9812024 b c" differ only in their highest 18 bits.
    words = [f"w{i}" for i in range(140_000)]
    text = " ".join(["a1142262", "b", "c", *words, "a9812024", "b", "c"])
    docs = spark.createDataFrame([(1, text), (2, f"{text} w7 w8 w9")], "doc_id long, text string")
    got = {r.doc_id: r.n_repeat_words for r in quality_rules.text_statistics(docs).select("doc_id", "n_repeat_words").collect()}
    assert got == {1: 0, 2: 6}
