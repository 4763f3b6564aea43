"""Removing long byte strings that occur more than once: sampled suffixes, the rest induced.

Sorting every suffix of a corpus moves many times its size.  Here a few suffixes are
compared, and all others are settled from them, as in induced suffix sorting:

1. A suffix is sampled where the hash of its first 16 bytes is the least of a stretch.
   Every string of the wanted length has one such place, given by its own bytes alone,
   so equal strings are sampled at the same offset.
2. Spark brings together sampled suffixes with a long common prefix.  Where also all that
   surrounds them is equal, every string around the sample is a repeat.
3. Only where the surroundings differ are the strings themselves hashed and compared, one
   set for each different surrounding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import repeats, rolling

LENGTH = 400
GRAM = 16
SLICE_BYTES = 2 << 20
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
SAMPLE = np.dtype([("prefix", np.uint64), ("around", np.uint64), ("back", np.uint8), ("less", np.uint8)])
FULL = np.dtype(np.uint64)


def _slices(batch: pa.RecordBatch):
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    for row, data, starts in rolling.text_slices(batch.column("text"), SLICE_BYTES):
        yield row, ids[row:row + len(starts) - 1], data, starts


def _stretches(data: np.ndarray) -> rolling.Stretches:
    return rolling.Stretches(data.astype(np.uint64) + np.uint64(1), rolling.BYTE_BASE)


def _starts(starts: np.ndarray, length: int) -> np.ndarray:
    """All starts of strings of this length within one text."""
    room = np.repeat(starts[1:], np.diff(starts)) - length
    return np.flatnonzero(np.arange(len(room)) <= room)


def _once(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One entry for each different key, and all entries whose key occurs again."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return np.sort(order[np.concatenate(([True], ~same))]), np.flatnonzero(again)


def _sample(length: int, buckets: int):
    width = length // 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, data, starts in _slices(batch):
                at = _starts(starts, length)
                if not len(at):
                    continue
                hashes = _stretches(data)
                place = rolling.least_in_stretch(hashes.windows(GRAM), width)[at]
                edge = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1))))
                low, high, place = at[edge], at[np.append(edge[1:], len(at)) - 1], place[edge]
                keys = np.empty(len(place), dtype=SAMPLE)
                keys["prefix"] = hashes.hash(place, place + length - width)
                keys["around"] = hashes.hash(low, high + length)
                keys["back"], keys["less"] = place - low, place - high
                once, again = _once(keys["around"])
                out = repeats.Sender(ids, starts[:-1], buckets)
                out.entries(place[once], keys[once], repeats.bucket_of(keys["prefix"][once], buckets))
                out.runs(low[again], high[again], False)
                yield out.batch()
    return run


def _compare_samples(doc, at, keys):
    low, high = at - keys["back"], at - keys["less"]
    order = np.lexsort((keys["around"], keys["prefix"]))
    prefix, around = keys["prefix"][order], keys["around"][order]
    edge = np.flatnonzero(np.concatenate(([True], (prefix[1:] != prefix[:-1]) | (around[1:] != around[:-1]))))
    size = np.diff(np.append(edge, len(order)))
    equal = order[np.repeat(size > 1, size)]
    yield doc[equal], low[equal], high[equal], False
    kind = prefix[edge]
    mixed = np.zeros(len(edge), dtype=bool)
    mixed[1:] = kind[1:] == kind[:-1]
    mixed[:-1] |= mixed[1:]
    one = order[edge[mixed]]
    yield doc[one], low[one], high[one], True


def _induce(length: int, buckets: int):
    """Hash the strings that the samples leave open; pass on what is settled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("found").is_valid())
            found = batch.column("found")
            for row, ids, data, starts in _slices(batch):
                out = repeats.Sender(ids, starts[:-1], buckets)
                near = np.zeros(len(data), dtype=bool)
                settled = []
                for i in range(len(ids)):
                    first, last = repeats.runs_of(found[row + i], True)
                    near[starts[i]:starts[i + 1]] = repeats.spans_mask(first, last, starts[i + 1] - starts[i])
                    first, last = repeats.runs_of(found[row + i], False)
                    settled.append((first + starts[i], last + starts[i]))
                out.runs(*map(np.concatenate, zip(*settled)), False)
                at = _starts(starts, length)
                at = at[near[at]]
                if len(at):
                    hashes = _stretches(data)
                    keys = hashes.hash(at, at + length)
                    grams = hashes.windows(GRAM)
                    place = rolling.least_in_stretch(grams, length // 4)[at]
                    once, again = _once(keys)
                    out.entries(at[once], keys[once], repeats.bucket_of(grams[place[once]], buckets))
                    out.runs(at[again], at[again], False)
                if out.rows:
                    yield out.batch()
    return run


def _equal(doc, at, keys):
    again = _once(keys)[1]
    yield doc[again], at[again], at[again], False


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, found in zip(*(batch.column(c) for c in ("doc_id", "text", "found"))):
                data = left = (text.as_py() or "").encode()
                spans = 0
                if found.is_valid:
                    first, last = repeats.runs_of(found)
                    gone = repeats.spans_mask(first, last + length - 1, len(data))
                    left = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                out.append((doc.as_py(), len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest(), left))
            columns = list(map(list, zip(*out))) if out else [[]] * 6
            types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
    return run


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts anywhere else.

    ``docs`` has unique ``doc_id`` and ``text``; other columns are ignored.  Strings lie in
    the UTF-8 bytes of one text and may overlap their repeats.  A null or empty text has
    no bytes; a document without an id is kept whole and compared with none.  Returns
    doc_id, n_bytes, n_removed, n_spans (stretches removed), kept (the bytes left, which
    may cut a character) and their SHA-256.
    """
    if length < 4 * GRAM or length > 1000:
        raise ValueError(f"length must be from {4 * GRAM} to 1000 bytes")
    buckets = repeats.bucket_count(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    samples = docs.where("doc_id IS NOT NULL").mapInArrow(_sample(length, buckets), repeats.SENT)
    near = repeats.exchange(samples, SAMPLE, _compare_samples)
    strings = repeats.with_runs(docs, near).mapInArrow(_induce(length, buckets), repeats.SENT)
    again = repeats.exchange(strings, FULL, _equal)
    return repeats.with_runs(docs, again).mapInArrow(_remove(length), RESULT)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its count of bytes in repeated 400-byte strings, and the digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_strings(docs).drop("kept")
