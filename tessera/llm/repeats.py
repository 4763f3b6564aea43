"""Finding repeated stretches of text across documents: packed exchange of hashes.

Each task hashes the stretches of its documents and sends them on by hash, many to a
row: a bucket number and a few packed number arrays.  So a shuffle moves a few bytes for
each position, and numpy compares a bucket at a time.  A hash found often in one task's
documents is sent once, so a passage found everywhere costs its bucket one entry for
each task's slice of documents, not one for each document.

What comes back for a document is a list of runs: first and last start (32-bit numbers,
in pairs) of the windows in question.  ``open`` runs still need a closer look.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SENT = "bucket int, ids binary, firsts binary, at binary, keys binary, open boolean"
FOUND = "doc_id long, runs binary, open boolean"
SENT_ARROW = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("firsts", pa.binary()),
                        ("at", pa.binary()), ("keys", pa.binary()), ("open", pa.bool_())])
FOUND_ARROW = pa.schema([("doc_id", pa.int64()), ("runs", pa.binary()), ("open", pa.bool_())])


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed differences; small for rising numbers."""
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    planes = steps.view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(blob: bytes) -> np.ndarray:
    n = int.from_bytes(blob[:4], "little")
    planes = np.frombuffer(pa.decompress(blob[4:], 8 * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel())


def bucket_count(spark: SparkSession) -> int:
    """Buckets to deal the hashes to: as many as a shuffle has partitions, and enough
    that a document's hits come back in about as many rows at every size."""
    return max(256, int(spark.conf.get("spark.sql.shuffle.partitions")))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int32)


class Sender:
    """Collects one slice of documents' entries as rows for the exchange."""

    def __init__(self, ids: np.ndarray, firsts: np.ndarray, buckets: int):
        self.ids, self.firsts, self.buckets = ids, firsts.astype(np.int64), buckets
        self.rows: list[tuple] = []

    def _row(self, bucket: int, at: np.ndarray, keys: bytes, open_: bool | None) -> None:
        docs = np.unique(np.searchsorted(self.firsts, at[::1], side="right") - 1)
        self.rows.append((bucket, pack(self.ids[docs]), pack(self.firsts[docs]), pack(at), keys, open_))

    def entries(self, at: np.ndarray, keys: np.ndarray, to: np.ndarray) -> None:
        """Send each position (rising) with its record of keys to the bucket in ``to``."""
        order = np.argsort(to.astype(np.uint16) if self.buckets < 1 << 16 else to, kind="stable")
        edges = np.searchsorted(to[order], np.arange(self.buckets + 1))
        for b in np.flatnonzero(np.diff(edges)):
            rows = order[edges[b]:edges[b + 1]]
            self._row(int(b), at[rows], keys[rows].tobytes(), None)

    def runs(self, first: np.ndarray, last: np.ndarray, open_: bool) -> None:
        """Pass on what this slice alone shows, by way of any bucket."""
        if len(first):
            self._row(int(self.ids[0]) % self.buckets, first, (last - first).astype(np.int32).tobytes(), open_)

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=t.type) for c, t in zip(zip(*self.rows), SENT_ARROW)], schema=SENT_ARROW)


def merged(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join runs, sorted by first start, that touch or overlap."""
    if not len(first):
        return first, last
    reach = np.maximum.accumulate(last)
    new = np.flatnonzero(np.concatenate(([True], first[1:] > reach[:-1] + 1)))
    return first[new], reach[np.append(new[1:] - 1, len(first) - 1)]


def found(doc: np.ndarray, first: np.ndarray, last: np.ndarray, open_: bool) -> pa.Table:
    """One row for each document with its runs."""
    order = np.lexsort((first, doc))
    doc, first, last = doc[order], first[order], last[order]
    if len(doc):
        new = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (first[1:] != last[:-1] + 1))))
        doc, first, last = doc[new], first[new], last[np.append(new[1:] - 1, len(doc) - 1)]
    pairs = np.column_stack((first, last)).astype(np.int32)
    edge = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1]))) if len(doc) else np.zeros(0, int)
    offsets = (np.append(edge, len(doc)) * 8).astype(np.int32)
    runs = pa.Array.from_buffers(pa.binary(), len(edge), [None, pa.py_buffer(offsets), pa.py_buffer(pairs)])
    return pa.table([pa.array(doc[edge], pa.int64()), runs, pa.array(np.full(len(edge), open_))], schema=FOUND_ARROW)


Judge = Callable[[np.ndarray, np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]]


def exchange(sent: DataFrame, record: np.dtype, judge: Judge) -> DataFrame:
    """Bring equal hashes together and return the runs that ``judge`` finds in them.

    ``judge(doc, at, keys)`` gets all entries of a bucket and returns (doc, first, last,
    open) arrays.
    """
    def compare(table: pa.Table) -> pa.Table:
        docs, ats, keys, out = [], [], [], []
        for row in table.to_batches():
            for ids, firsts, at, key, open_ in zip(*(row.column(i) for i in range(1, 6))):
                ids, firsts, at = unpack(ids.as_py()), unpack(firsts.as_py()), unpack(at.as_py())
                which = np.searchsorted(firsts, at, side="right") - 1
                doc, at = ids[which], (at - firsts[which]).astype(np.int32)
                if open_.is_valid:
                    out.append(found(doc, at, at + np.frombuffer(key.as_py(), np.int32), open_.as_py()))
                else:
                    docs.append(doc)
                    ats.append(at)
                    keys.append(np.frombuffer(key.as_py(), record))
        if docs:
            out += [found(*x) for x in judge(np.concatenate(docs), np.concatenate(ats), np.concatenate(keys))]
        return pa.concat_tables(out) if out else FOUND_ARROW.empty_table()

    return sent.groupBy("bucket").applyInArrow(compare, FOUND)


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with their lists of runs; null for those without any."""
    mine = runs.groupBy("doc_id").agg(F.collect_list(F.struct("runs", "open")).alias("found"))
    return docs.join(mine, "doc_id", "left")


def runs_of(found_: pa.Scalar, open_: bool | None = None) -> tuple[np.ndarray, np.ndarray]:
    """One document's runs, merged; only the open or closed ones if asked."""
    parts = [x["runs"] for x in found_.as_py() or () if open_ is None or x["open"] == open_]
    pairs = np.frombuffer(b"".join(parts), dtype=np.int32).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    return merged(pairs[:, 0], pairs[:, 1])


def spans_mask(first: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """True for every place from a first to its last, within n places."""
    change = np.zeros(n + 1, dtype=np.int32)
    np.add.at(change, np.clip(first, 0, n), 1)
    np.add.at(change, np.clip(last + 1, 0, n), -1)
    return np.cumsum(change[:n]) > 0
