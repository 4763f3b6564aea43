"""Removing lines that many documents share, in a form that can be undone.

The truth is an exact table of references: for each line's key, in how many documents it
occurs.  Adding or deleting documents adds to or takes from these counts.  Keys at or above
the threshold are blocked; sharded cuckoo filters hold their fingerprints, and unlike a
Bloom filter also let go of a key whose count has fallen.  Documents are tested against
the filters where they lie, so neither texts nor lines are shuffled for it.  The few keys
that a filter takes for blocked are found from the exact table and passed along, which
makes the answer exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

THRESHOLD = 10
KEYS_PER_SHARD = 200_000
FILTER_BYTES = 64 << 20
FULL = 0.8  # share of a filter's slots that may be taken
SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARDS = "shard int, slots binary"


class CuckooFilter:
    """A set of 64-bit keys as 32-bit fingerprints in buckets of four, with deletion."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots  # buckets x 4; 0 is free

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(2, int(np.ceil(np.log2(max(n, 1) / 3)))), 4), dtype=np.uint32))

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each key's fingerprint and its two buckets."""
        keys = keys.astype(np.uint64)
        print_ = (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        print_[print_ == 0] = 1
        first = (keys >> np.uint64(32)) & np.uint64(len(self.slots) - 1)
        return print_, first, self._other(first, print_)

    def _other(self, bucket, print_):
        spread = (np.asarray(print_, dtype=np.uint64) * np.uint64(0x5BD1E995)) >> np.uint64(7)
        return bucket ^ (spread & np.uint64(len(self.slots) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        print_, one, two = self.places(keys)
        return ((self.slots[one] == print_[:, None]) | (self.slots[two] == print_[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        for print_, one, two in zip(*self.places(keys)):
            if not self._put(one, print_) and not self._put(two, print_):
                self._displace(one, print_)

    def _put(self, bucket, print_) -> bool:
        free = np.flatnonzero(self.slots[bucket] == 0)
        if len(free):
            self.slots[bucket, free[0]] = print_
        return len(free) > 0

    def _displace(self, bucket, print_) -> None:
        for step in range(500):
            held = self.slots[bucket, step % 4]
            self.slots[bucket, step % 4] = print_
            bucket, print_ = self._other(bucket, held), held
            if self._put(bucket, print_):
                return
        raise OverflowError(f"the filter is full at {len(self.slots)} buckets; rebuild it from the reference counts")

    def delete(self, keys: np.ndarray) -> None:
        for print_, one, two in zip(*self.places(keys)):
            for bucket in (one, two):
                held = np.flatnonzero(self.slots[bucket] == print_)
                if len(held):
                    self.slots[bucket, held[0]] = 0
                    break


def line_keys(text: Column) -> Column:
    """A 64-bit key for each line of a text; 0 for a blank one.

    White space around a line and the case of A-Z don't count.
    """
    text = F.coalesce(text, F.lit(""))
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    key = lambda line: F.when(line == "", F.lit(0).cast("long")).otherwise(F.xxhash64(line))
    return F.transform(F.split(folded, "\n"), lambda line: key(F.btrim(line, F.lit(SPACE))))


def count_references(docs: DataFrame) -> DataFrame:
    """In how many documents each line key occurs: key, n_docs."""
    keys = docs.select(F.explode(F.array_distinct(line_keys(F.col("text")))).alias("key"))
    return keys.where("key <> 0").groupBy("key").agg(F.count("*").alias("n_docs"))


def change_references(references: DataFrame, added: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The counts after documents came or went; deleting what was added restores them."""
    for docs, sign in ((added, 1), (deleted, -1)):
        if docs is not None:
            references = references.unionByName(count_references(docs).withColumn("n_docs", F.col("n_docs") * sign))
    return references.groupBy("key").agg(F.sum("n_docs").alias("n_docs")).where("n_docs > 0")


def _shard(shards: int) -> Column:
    return F.pmod(F.hash("key"), F.lit(shards))


def build_filters(references: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """A cuckoo filter of the blocked keys of each shard: shard, slots."""
    blocked = references.where(F.col("n_docs") >= threshold).select("key")
    shards = blocked.count() // KEYS_PER_SHARD + 1

    def build(shard: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.for_keys(2 * len(rows))
        made.insert(rows["key"].to_numpy())
        return pd.DataFrame({"shard": [shard[0]], "slots": [made.slots.tobytes()]})

    every = references.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    built = blocked.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(build, SHARDS)
    return every.join(built, "shard", "left")  # a shard without blocked keys has no slots


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Insert keys whose count has reached the threshold, delete those that fell below it.

    A shard whose filter would be more than FULL is built anew, larger, from all its keys.
    """
    number = _shard(filters.count())
    blocked = after.where(F.col("n_docs") >= threshold).select("key", number.alias("shard"))
    room = F.coalesce(F.octet_length("slots") / 4, F.lit(0))
    sizes = (filters.join(blocked.groupBy("shard").agg(F.count("*").alias("held")), "shard", "left")
             .select("shard", (F.coalesce("held", F.lit(0)) > room * FULL).alias("tight")))
    was, now = (F.coalesce(F.col(c), F.lit(0)) >= threshold for c in ("n_before", "n_after"))
    changed = (before.withColumnRenamed("n_docs", "n_before")
               .join(after.withColumnRenamed("n_docs", "n_after"), "key", "full")
               .where(was != now).select("key", number.alias("shard"), now.alias("blocked")))
    rows = (changed.join(sizes.where("NOT tight"), "shard")
            .unionByName(blocked.withColumn("blocked", F.lit(True)).join(sizes.where("tight"), "shard")))

    def apply(shard: tuple, old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        held = old["slots"].iloc[0]
        if len(rows) and rows["tight"].iloc[0]:
            held = CuckooFilter.for_keys(2 * len(rows)).slots.tobytes()
        if held is not None:
            keep = CuckooFilter(np.frombuffer(held, np.uint32).reshape(-1, 4).copy())
            keep.delete(rows.loc[~rows["blocked"], "key"].to_numpy())
            keep.insert(rows.loc[rows["blocked"], "key"].to_numpy())
            held = keep.slots.tobytes()
        return pd.DataFrame({"shard": [shard[0]], "slots": [held]})

    return filters.groupBy("shard").cogroup(rows.groupBy("shard")).applyInPandas(apply, SHARDS)


def _blocks(filters: DataFrame, limit: int) -> Iterator[list[int]]:
    """Shards in groups whose filters take at most ``limit`` bytes together."""
    group, held = [], 0
    for shard, size in filters.select("shard", F.octet_length("slots")).where("slots IS NOT NULL").orderBy("shard").toLocalIterator():
        if group and held + size > limit:
            yield group
            group, held = [], 0
        group.append(shard)
        held += size
    if group:
        yield group


def _shard_numbers(keys: np.ndarray, shards: int) -> np.ndarray:
    """``_shard`` in numpy: Spark's 32-bit murmur hash of a 64-bit key, modulo the shards."""
    def turn(x, r):
        return ((x << np.uint32(r)) | (x >> np.uint32(32 - r))).astype(np.uint32)

    keys = keys.astype(np.int64).view(np.uint64)
    h = np.full(len(keys), 42, dtype=np.uint32)
    for half in ((keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), (keys >> np.uint64(32)).astype(np.uint32)):
        h ^= turn(half * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)
        h = turn(h, 13) * np.uint32(5) + np.uint32(0xE6546B64)
    h ^= np.uint32(8)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        h = (h ^ (h >> np.uint32(shift))) * np.uint32(factor)
    return h.view(np.int32) % shards


def _tester(holds, wrong: np.ndarray):
    @F.pandas_udf("array<boolean>")
    def test(lines: pd.Series, before: pd.Series) -> pd.Series:
        if not len(lines):
            return lines
        values = np.concatenate(lines.to_list())
        hit = (holds(values) & ~np.isin(values, wrong)) | np.concatenate(before.to_list()).astype(bool)
        return pd.Series(np.split(hit, np.cumsum([len(x) for x in lines])[:-1]))
    return test


def blocked_lines(keys: DataFrame, references: DataFrame, filters: DataFrame,
                  threshold: int = THRESHOLD, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Add to rows with ``keys`` (a list for each document) the list ``blocked`` of true or false.

    Filters are sent to the executors in groups of at most ``filter_bytes``; documents pass
    once for each group.
    """
    spark = keys.sparkSession
    shards = filters.count()
    keys = keys.withColumn("blocked", F.transform("keys", lambda _: F.lit(False)))
    groups = list(_blocks(filters, filter_bytes))
    for group in groups:
        rows = filters.where(F.col("shard").isin(group)).collect()
        sent = spark.sparkContext.broadcast({r.shard: bytes(r.slots) for r in rows})

        def holds(values: np.ndarray, sent=sent) -> np.ndarray:
            out = np.zeros(len(values), dtype=bool)
            shard = _shard_numbers(values, shards)
            for number, slots in sent.value.items():
                mine = np.flatnonzero((shard == number) & (values != 0))
                out[mine] = CuckooFilter(np.frombuffer(slots, np.uint32).reshape(-1, 4)).contains(values[mine])
            return out

        def mistaken(batches: Iterator[pd.DataFrame], holds=holds) -> Iterator[pd.DataFrame]:
            for rows in batches:
                yield rows[holds(rows["key"].to_numpy())]

        # About one key in 500 million: fingerprints have 32 bits.
        wrong = np.array([r.key for r in references.where(F.col("n_docs") < threshold).select("key")
                          .mapInPandas(mistaken, "key long").toLocalIterator()], dtype=np.int64)

        keys = keys.withColumn("blocked", _tester(holds, wrong)("keys", "blocked"))
        if len(groups) > 1:
            keys = keys.checkpoint()  # so that one group of filters is in memory at a time
    return keys


def drop_common_lines(docs: DataFrame, threshold: int = THRESHOLD, references: DataFrame | None = None) -> DataFrame:
    """Drop every line whose key occurs in at least ``threshold`` documents.

    Lines end at ``\\n``; a null or empty text is one empty line, and blank lines always
    stay.  ``references`` defaults to the counts of ``docs`` themselves; repeated rows
    count as documents of their own.  Keeps all columns of ``docs``, with ``text`` the lines
    left (never null), and adds n_lines and n_dropped.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    references = (count_references(docs) if references is None else references).checkpoint()
    filters = build_filters(references, threshold).checkpoint()
    rows = docs.select(F.struct("*").alias("doc"), line_keys(F.col("text")).alias("keys"))
    rows = blocked_lines(rows, references, filters, threshold)
    lines = F.split(F.coalesce("doc.text", F.lit("")), "\n")
    kept = F.filter(lines, lambda line, i: ~F.get("blocked", i))
    columns = [F.array_join(kept, "\n").alias("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns]
    return rows.select(*columns, F.size(lines).cast("long").alias("n_lines"),
                       F.size(F.filter("blocked", lambda x: x)).cast("long").alias("n_dropped"))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how many of its lines ten or more documents share, and the digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
