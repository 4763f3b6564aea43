import hashlib
import random
import zlib

import pytest

from tessera.llm import merkle_manifest
from tessera.llm.merkle_manifest import manifest

SCHEMA = "tree string, doc_id bigint, source string, lang string, n_chars bigint, text string, digest int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def reduce_runs(nodes):
    """Root of a list of digests and for each its siblings as (is_left, digest)."""
    paths = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for m in members[i]:
                paths[m].append((False, nodes[i + 1]))
            for m in members[i + 1]:
                paths[m].append((True, nodes[i]))
        for i in range(len(nodes) - 1 if len(nodes) % 2 else len(nodes), len(nodes)):
            for m in members[i]:
                paths[m].append(None)
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], paths


def plain_manifest(rows):
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0], leaf(*r))) for lang in langs]
    trees = [reduce_runs([leaf(*r) for r in group]) for group in groups]
    root, tops = reduce_runs([subroot for subroot, _ in trees])
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            folded = leaf(*row)
            if row[0] is not None and row[3] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0:
                folded = leaf(*row[:3], row[3] + 1, row[4])
            for sibling in path + top:
                folded = h(folded) if sibling is None else h(sibling[1], folded) if sibling[0] else h(folded, sibling[1])
            proof = h(*[sibling[1] for sibling in path + top if sibling])
            yield row[0], leaf(*row), subroot, root, proof, folded, folded == root


@pytest.mark.parametrize("height", [2, 12])
def test_manifest_equals_a_plain_version(spark, monkeypatch, height):
    monkeypatch.setattr(merkle_manifest, "HEIGHT", height)
    draw = random.Random(height)
    rows = [(i, draw.choice(["a", None, "bé"]), draw.choice(["en"] * 9 + ["de", "é", None]), draw.choice([None, i, 2**62]), draw.choice(["", None, "té\nxt", "y" * 99_999]))
            for i in draw.sample(range(2**60, 2**60 + 400), 90)]
    rows += [rows[0], rows[0], (None, None, None, None, None), (None, "s", "en", 5, "t"), (5, "s", "one", 2**63 - 1, "t")]
    df = spark.createDataFrame([("x", *r, 1) for r in rows], SCHEMA)
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, manifest(df).collect()), key=key) == sorted(plain_manifest(rows), key=key)


def test_single_rows_and_empty_tables(spark):
    rows = [(7, "s", "en", 1, "t")]
    df = spark.createDataFrame([("x", *r, 1) for r in rows], SCHEMA)
    assert [tuple(r) for r in manifest(df).collect()] == list(plain_manifest(rows))
    assert manifest(df.limit(0)).count() == 0
