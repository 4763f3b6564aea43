"""Linking near-copies: an n-gram Jaccard join over size-banded tiles.

1. Each text becomes its set of word shingles.  Equal sets count as one from here on.
2. Sets of similar size and content meet in tiles: a tile's key is a size band and three
   least hashes of the set.  With 40 such keys, two sets of Jaccard similarity 0.75 miss
   each other with a chance under 1e-9, less than that of a hash collision in a corpus
   this method is meant for, and texts that merely share a passage rarely meet.
3. Hashed bitmaps of the sets bound each pair's overlap from above; what passes is settled
   by intersecting the sorted shingle arrays.
4. First each set is compared only with one set of each of its tiles, then with a few others
   while they are not connected.  Only what is still apart then is compared pair by pair, so a group of thousands of near-copies
   costs a few comparisons for each, not one for each pair, yet no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm import rolling
from tessera.session import stored

SHINGLE = 5
SIMILARITY = 75  # percent
TILES = 40
HASHES = 3
BITMAP_WORDS = 32  # of 64 bits
BAND = 3.0  # the largest size in a band over the least
STAR_ROUNDS = 3
SLICE_BYTES = 1 << 20
SLICE_EDGES = 500_000
BLOCK = 2000  # sets compared with as many others at a time

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
_rng = np.random.default_rng(7)
FACTORS = _rng.integers(0, 1 << 63, TILES * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = "doc_id long, size long, digest long, tiles array<long>, bitmap array<long>"
SETS = "doc_id long, shingles array<long>"


def shingle_sets(column: pa.Array, length: int = SHINGLE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a text column: first row, sorted distinct shingle hashes end to end, each row's start.

    A text with fewer words than a shingle has them all as its one shingle.
    """
    for row, data, starts in rolling.text_slices(column, SLICE_BYTES):
        data = FOLD[data]
        at, end, firsts = rolling.words(data, starts)
        hashes = rolling.Stretches(rolling.word_hashes(data, at, end), rolling.WORD_BASE)
        counts = np.diff(firsts)
        n = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
        first = np.concatenate(([0], np.cumsum(n)))
        doc = np.repeat(np.arange(len(n)), n)
        begin = firsts[:-1][doc] + np.arange(first[-1]) - first[:-1][doc]
        shingles = hashes.hash(begin, np.minimum(begin + length, firsts[1:][doc]))
        order = np.lexsort((shingles, doc))
        doc, shingles = doc[order], shingles[order]
        keep = np.concatenate(([True], (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1]))) if len(doc) else np.zeros(0, bool)
        yield row, shingles[keep], np.searchsorted(doc[keep], np.arange(len(n) + 1))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for row, shingles, starts in shingle_sets(batch.column("text")):
            size = np.diff(starts)
            full = np.flatnonzero(size)
            least = np.zeros((len(FACTORS), len(size)), dtype=np.uint64)
            bitmap = np.zeros((len(size), BITMAP_WORDS), dtype=np.uint64)
            digest = np.zeros(len(size), dtype=np.uint64)
            if len(full):
                for i, factor in enumerate(FACTORS):
                    least[i, full] = np.minimum.reduceat(shingles * factor, starts[full])
                digest[full] = np.add.reduceat(rolling.mix(shingles), starts[full])
                bit = (shingles >> np.uint64(20)) % np.uint64(64 * BITMAP_WORDS)
                doc = np.repeat(np.arange(len(size)), size)
                np.bitwise_or.at(bitmap, (doc, (bit >> np.uint64(6)).astype(int)), np.uint64(1) << (bit & np.uint64(63)))
            tiles = np.zeros((len(size), TILES), dtype=np.uint64)
            for i in range(HASHES):
                tiles = rolling.mix(tiles * np.uint64(31) + least[i::HASHES].T + np.arange(TILES, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(row, len(size)), pa.array(size, pa.int64()), pa.array(digest.view(np.int64)),
                 _lists(tiles.ravel(), np.arange(len(size) + 1) * TILES),
                 _lists(bitmap.ravel(), np.arange(len(size) + 1) * BITMAP_WORDS)],
                ["doc_id", "size", "digest", "tiles", "bitmap"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, shingles, starts in shingle_sets(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(starts) - 1), _lists(shingles, starts)],
                                             ["doc_id", "shingles"])


@F.pandas_udf(LongType())
def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """How many values two sorted arrays share."""
    def shared(a: np.ndarray, b: np.ndarray) -> int:
        if len(a) > len(b):
            a, b = b, a
        return int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))
    return pd.Series([shared(a.view(np.uint64), b.view(np.uint64)) for a, b in zip(left, right)], dtype="int64")


def _may_link(left: str, right: str, percent: int) -> Column:
    """Sizes and bitmaps allow the similarity: each differing bit is a shingle not shared."""
    a, b = F.col(f"{left}.size"), F.col(f"{right}.size")
    differ = sum((F.bit_count(F.col(f"{left}.bitmap")[i].bitwiseXOR(F.col(f"{right}.bitmap")[i])) for i in range(BITMAP_WORDS)), F.lit(0))
    shared = (a + b - differ) / 2
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (shared * 100 >= (a + b - shared) * percent)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose shingle sets reach the similarity."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    sizes = F.size("set_a") + F.size("set_b")
    return (pairs.withColumn("shared", overlap("set_a", "set_b"))
            .where(F.col("shared") * 100 >= (sizes - F.col("shared")) * percent).select("a", "b"))


def _local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's edges by one from each node to the least node they connect it with."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    for first in range(0, len(nodes), 100_000):
        part = nodes[first:first + 100_000]
        yield pa.RecordBatch.from_pydict({"a": part, "b": [root(node) for node in part]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def component_labels(links: DataFrame, slice_edges: int = SLICE_EDGES) -> DataFrame:
    """The least id reachable from each linked id: id, component.  ``links`` has two columns of ids.

    Tasks of up to ``slice_edges`` links first connect what they can by themselves.  If that
    was one task, the result is whole; else rounds of least labels, in which each label also
    takes that of its own head, join the tasks' parts.
    """
    held = links.count()
    forest = stored(links.toDF("a", "b").coalesce(-(-held // slice_edges) or 1).mapInArrow(_local_forest, "a long, b long"))
    if held <= slice_edges:
        return forest.toDF("id", "component")
    forest = forest.where("a <> b")
    edges = stored(forest.union(forest.select("b", "a")).toDF("id", "other"))
    labels = stored(edges.groupBy("id").agg(F.least("id", F.min("other")).alias("component")))
    while True:
        near = edges.join(labels.withColumnRenamed("id", "other"), "other").select("id", "component")
        heads = labels.join(labels.toDF("component", "head"), "component").select("id", F.col("head").alias("component"))
        after = stored(near.union(heads).groupBy("id").agg(F.min("component").alias("component")))
        moved = after.join(labels.toDF("id", "before"), "id").where("component < before").limit(1).count()
        labels = after
        if not moved:
            return labels


def _open_tiles(places: DataFrame, labels: DataFrame) -> DataFrame:
    """The places of tiles whose sets are not all connected yet, with each set's component
    and the most common one of the tile."""
    labelled = (places.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    split = labelled.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.mode("component").alias("main"), F.count("*").alias("held")).where("low < high")
    return stored(labelled.join(stored(split.select("tile", "main", "held")), "tile"))


def _apart_pairs(places: DataFrame, percent: int) -> DataFrame:
    """Pairs of each tile's sets from different components whose sizes and bitmaps allow a link.

    Sets of the tile's main component are not compared with each other.  A large tile is
    cut into blocks, each compared with each, so that a task holds few sets at a time.
    """
    blocks = F.ceil(F.col("held") / BLOCK).cast("int")
    every, own = F.explode(F.sequence(F.lit(0), blocks - 1)), F.pmod(F.hash("doc_id"), blocks)
    rows = ["doc_id", "component", "s.size", "s.bitmap"]
    left = places.where("component <> main").select("tile", own.alias("i"), every.alias("j"), F.lit(True).alias("left"), *rows)
    right = places.select("tile", every.alias("i"), own.alias("j"), F.lit(False).alias("left"), *rows)
    tasks = max(256, int(places.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def compare(table: pa.Table) -> pa.Table:
        tile, i, j, side, doc, component, size = (table.column(c).to_numpy() for c in ("tile", "i", "j", "left", "doc_id", "component", "size"))
        bitmap = table.column("bitmap").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, BITMAP_WORDS)
        order = np.lexsort((~side, j, i, tile))
        change = np.flatnonzero((np.diff(tile[order]) != 0) | (np.diff(i[order]) != 0) | (np.diff(j[order]) != 0)) + 1
        found = [np.zeros((0, 2), dtype=np.int64)]
        for block in np.split(order, change):
            ones = block[:np.count_nonzero(side[block])]
            others = block[len(ones):]
            for one in ones:
                near = others[component[others] != component[one]]
                near = near[np.minimum(size[near], size[one]) * 100 >= np.maximum(size[near], size[one]) * percent]
                differ = np.bitwise_count(bitmap[near] ^ bitmap[one]).sum(axis=1, dtype=np.int64)
                total = size[near] + size[one]
                near = near[(total - differ) * 100 >= (total + differ) * percent]
                found.append(np.sort(np.column_stack((np.full(len(near), doc[one]), doc[near])), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    rows = left.union(right).withColumn("task", F.pmod(F.hash("tile", "i", "j"), F.lit(tasks)))
    return rows.groupBy("task").applyInArrow(compare, "a long, b long").distinct()


def near_copy_groups(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Connect documents whose sets of five-word shingles are at least ``percent`` similar.

    ``docs`` has unique ``doc_id`` and ``text``; other columns are ignored.  Words are
    split at white space, A-Z in lower case.  Returns doc_id, n_shingles and component_id,
    the least id reachable by links.  A document without words or id links with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(_sketch, SKETCH))
    full = sketches.where("size > 0 AND doc_id IS NOT NULL")
    classes = stored(full.groupBy("digest", "size").agg(F.min("doc_id").alias("first")))
    firsts = full.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    # A set whose larger partners may be in the next size band goes there as well.
    band = lambda size: F.floor(F.log(size) / F.log(F.lit(BAND))).cast("long")
    bands = F.array_distinct(F.array(band(F.col("size").cast("double")), band(F.col("size") * 100 / percent + 1e-6)))
    places = (firsts.select("doc_id", "tiles", F.explode(bands).alias("band"))
              .select("doc_id", "band", F.explode("tiles").alias("key"))
              .select("doc_id", F.xxhash64("key", "band").alias("tile")))
    tiles = places.groupBy("tile").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    shared = stored(places.join(stored(tiles.select("tile", "head")), "tile"))
    members = stored(shared.select("doc_id").distinct())
    sets = stored(docs.join(members, "doc_id", "left_semi").mapInArrow(_sets, SETS))
    small = stored(firsts.join(members, "doc_id", "left_semi").select("doc_id", F.struct("size", "bitmap").alias("s")))

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.join(small.toDF("a", "sa"), "a").join(small.toDF("b", "sb"), "b")
        return stored(_linked(both.where(_may_link("sa", "sb", percent)).select("a", "b"), sets, percent))

    links = linked(shared.where("head < doc_id").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct())
    labels = component_labels(links)
    open_ = _open_tiles(shared.select("tile", "doc_id"), labels)
    for turn in range(STAR_ROUNDS):
        # Another set of each tile, picked by hash, is compared with those not yet connected to it.
        heads = stored(open_.groupBy("tile").agg(F.min_by(F.struct("doc_id", "component"), F.hash("doc_id", "tile", F.lit(turn))).alias("head")))
        stars = open_.join(heads, "tile").where("component <> head.component")
        more = linked(stars.select(F.least("doc_id", "head.doc_id").alias("a"), F.greatest("doc_id", "head.doc_id").alias("b")).distinct())
        if more.isEmpty():
            break
        labels = component_labels(labels.union(more))  # a label is a link as well
        open_ = _open_tiles(open_.select("tile", "doc_id"), labels)
    pairs = _apart_pairs(open_.join(small, "doc_id"), percent)
    more = linked(pairs)
    if not more.isEmpty():
        labels = component_labels(labels.union(more))

    groups = stored(classes.join(labels.withColumnRenamed("id", "first"), "first", "left")
                    .select("digest", "size", F.coalesce("component", "first").alias("component_id")))
    return (sketches.select("doc_id", "size", "digest").join(groups, ["digest", "size"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near-copies."""
    return near_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
