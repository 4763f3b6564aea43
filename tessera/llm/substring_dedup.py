"""Removing word passages that were already seen: fixed-block anchors.

1. Every document is cut into non-overlapping blocks of half a window.  Any repeated
   window holds one whole block of the earlier text, so every rolling stretch of block
   length probes the index of blocks; short hashes do for this.
2. Around the hits, whole windows are hashed in full and compared.  Each window that
   also starts earlier is a repeat; touching windows merge into maximal exact repeats.
3. The words of those repeats are removed.

Step 1 only narrows the search: step 2 settles every window from its full hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import repeats, rolling

WINDOW = 20
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
SHORT = np.dtype(np.uint32)
FULL = np.dtype(np.uint64)


def _slices(batch: pa.RecordBatch):
    """(first row, ids, words' hashes, each row's first word) for slices of a batch."""
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    for first, data, starts in rolling.text_slices(batch.column("text")):
        at, end, firsts = rolling.words(data, starts)
        yield first, ids[first:first + len(starts) - 1], rolling.word_hashes(data, at, end), firsts


def _inside(firsts: np.ndarray, n: int, length: int) -> np.ndarray:
    """Starts of the windows of this length that lie in one document."""
    room = np.repeat(firsts[1:], np.diff(firsts))
    return np.flatnonzero(np.arange(n) + length <= room)


def _route(hashes: rolling.Stretches, length: int) -> np.ndarray:
    """For every window, its three words of least hash.

    Equal windows agree on them, and neighbouring windows mostly share them, so hits
    that belong together reach the same bucket and come back as one run.
    """
    grams = hashes.windows(3)
    return grams[rolling.least_in_stretch(grams, length - 2)]


def _probe(block: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, hashes, firsts in _slices(batch):
                at = _inside(firsts, len(hashes), block)
                if not len(at):
                    continue
                hashes = rolling.Stretches(hashes, rolling.WORD_BASE)
                keys, route = hashes.windows(block)[at], _route(hashes, block)[at]
                in_doc = at - np.repeat(firsts[:-1], np.diff(firsts))[at]
                # Blocks of the index come first among equal keys, so one stands for all.
                rank = np.argsort(in_doc % block != 0, kind="stable")
                rank = rank[np.argsort(keys[rank], kind="stable")]
                same = keys[rank][1:] == keys[rank][:-1]
                head = np.concatenate(([True], ~same))
                again = np.zeros(len(at), dtype=bool)
                again[rank[1:][same]] = again[rank[:-1][same]] = True
                once = np.sort(rank[head])
                out = repeats.Sender(ids, firsts[:-1], buckets)
                out.entries(at[once], keys[once].astype(np.uint32), repeats.bucket_of(route[once], buckets))
                out.runs(at[again], at[again], True)
                yield out.batch()
    return run


def _hits(block: int) -> repeats.Judge:
    def judge(doc, at, keys):
        order = np.argsort(keys, kind="stable")
        edge = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1])))
        size = np.diff(np.append(edge, len(order)))
        indexed = np.logical_or.reduceat(at[order] % block == 0, edge)
        hit = order[np.repeat((size > 1) & indexed, size)]
        yield doc[hit], at[hit], at[hit], True
    return judge


def _confirm(window: int, buckets: int):
    """Full hashes of the windows around each document's hits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.column("found")
            batch = batch.filter(hits.is_valid())
            hits = batch.column("found")
            for row, ids, hashes, firsts in _slices(batch):
                near = np.zeros(len(hashes), dtype=bool)
                for i in range(len(ids)):
                    first, last = repeats.runs_of(hits[row + i])
                    mine = slice(firsts[i], firsts[i + 1])
                    near[mine] = repeats.spans_mask(first - window // 2, last, firsts[i + 1] - firsts[i])
                at = _inside(firsts, len(hashes), window)
                at = at[near[at]]
                if not len(at):
                    continue
                hashes = rolling.Stretches(hashes, rolling.WORD_BASE)
                keys, route = hashes.windows(window)[at], _route(hashes, window)[at]
                doc = np.repeat(ids, np.diff(firsts))[at]
                order = np.lexsort((at, doc, keys))
                head = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
                once, again = np.sort(order[head]), np.sort(order[~head])
                out = repeats.Sender(ids, firsts[:-1], buckets)
                out.entries(at[once], keys[once], repeats.bucket_of(route[once], buckets))
                out.runs(at[again], at[again], False)
                yield out.batch()
    return run


def _later(doc, at, keys):
    """All but the earliest of equal windows."""
    order = np.lexsort((at, doc, keys))
    later = order[1:][keys[order][1:] == keys[order][:-1]]
    yield doc[later], at[later], at[later], False


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, found in zip(*(batch.column(c) for c in ("doc_id", "text", "found"))):
                words = (text.as_py() or "").encode().split()
                kept = words
                if found.is_valid:
                    first, last = repeats.runs_of(found)
                    kept = list(compress(words, ~repeats.spans_mask(first, last + window - 1, len(words))))
                left = b" ".join(kept)
                out.append((doc.as_py(), len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), left.decode()))
            names = ("doc_id", "n_words", "n_removed", "kept_sha256", "kept_text")
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))) if out else {n: [] for n in names},
                                             pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                                                        ("kept_sha256", pa.string()), ("kept_text", pa.string())]))
    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word in a window of ``window`` words that also starts earlier.

    Earlier means in a document of smaller id, or before in the same one.  ``docs`` has
    ``doc_id`` and ``text``; other columns are ignored.  Ids are unique but for rows that
    repeat exactly, which count as one.  A null or empty text has
    no words; a document without an id is kept whole and compared with none.  Returns doc_id,
    n_words, n_removed, kept_text (the words left, one space between) and its SHA-256.
    """
    if window % 2:
        raise ValueError("window must be even: a repeat has to hold a block of half its length")
    buckets = repeats.bucket_count(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if not docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.distinct()
    known = docs.where("doc_id IS NOT NULL")
    sent = known.mapInArrow(_probe(window // 2, buckets), repeats.SENT)
    hits = repeats.exchange(sent, SHORT, _hits(window // 2))
    windows = repeats.with_runs(docs, hits).mapInArrow(_confirm(window, buckets), repeats.SENT)
    again = repeats.exchange(windows, FULL, _later)
    return repeats.with_runs(docs, again).mapInArrow(_remove(window), RESULT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its count of words in already-seen 20-word passages, and the digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
