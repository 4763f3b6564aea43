"""Removing repeats and linking near-copies, against brute force on small and odd rows."""

import hashlib
from collections import Counter

import pytest

from tessera.llm import line_dedup, ngram_join, substring_dedup, suffix_dedup

LONG = " ".join(f"w{i % 97}x{i % 89}" for i in range(200))
ROWS = [(1, LONG), (2, "intro " + LONG), (3, None), (4, ""), (5, " \t\n "), (6, LONG), (7, "a" * 900), (8, "é " + LONG[300:900]),
        (9, "For " * 150), (10, "short text"), (11, "Short  text"), (12, LONG.replace("w5x5", "changed"))]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", i) for i, t in ROWS], "doc_id long, text string, words string, size long")


def test_repeated_passages_match_brute_force(docs):
    seen, want = set(), {}
    for doc, text in ROWS:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert got == want


def test_repeated_strings_match_brute_force(docs):
    texts = {doc: (text or "").encode() for doc, text in ROWS}
    seen = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    for r in suffix_dedup.remove_repeated_strings(docs).collect():
        text = texts[r.doc_id]
        gone = {j for i in range(len(text) - 399) if seen[text[i:i + 400]] > 1 for j in range(i, i + 400)}
        left = bytes(b for i, b in enumerate(text) if i not in gone)
        assert (r.n_bytes, r.n_removed, bytes(r.kept)) == (len(text), len(gone), left)
        assert r.kept_sha256 == hashlib.sha256(left).hexdigest()


def test_near_copies_match_brute_force(docs):
    sets = {}
    for doc, text in ROWS:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_copy_groups(docs).collect()}
    assert got == {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_common_lines_go_and_come_back(spark):
    rows = [(i, f"  Shared LINE\nown {i}\n") for i in range(10)] + [(20, None), (21, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_common_lines(docs).collect()}
    assert got == {i: (f"own {i}\n", 3, 1) for i in range(10)} | {20: ("", 1, 0), 21: ("", 1, 0)}
    counts = line_dedup.count_references(docs).checkpoint()
    more = line_dedup.change_references(counts, added=docs).checkpoint()
    assert sorted(line_dedup.change_references(more, deleted=docs).collect()) == sorted(counts.collect())
    few = line_dedup.change_references(counts, deleted=docs.where("doc_id < 3")).checkpoint()
    assert {r.text for r in line_dedup.drop_common_lines(docs.where("doc_id = 5"), references=few).collect()} == {"  Shared LINE\nown 5\n"}


def test_cuckoo_filter_holds_and_releases():
    import numpy as np
    keys = np.random.default_rng(1).integers(-2**62, 2**62, 3000)
    held = line_dedup.CuckooFilter.for_keys(2 * len(keys))
    held.insert(keys)
    assert held.contains(keys).all()
    held.delete(keys[:1000])
    assert held.contains(keys[1000:]).all() and held.contains(keys[:1000]).sum() < 3


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for work in (substring_dedup.remove_repeated_passages, suffix_dedup.remove_repeated_strings,
                 ngram_join.near_copy_groups, line_dedup.drop_common_lines):
        assert work(empty).collect() == []
