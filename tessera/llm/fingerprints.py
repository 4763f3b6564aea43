"""SimHash fingerprints of documents, and the search for all within a Hamming radius.

A text's distinct lower-case words vote on 128 signed bits: each word's hash says yes or no
to every bit, with the word's length as its weight, so that short function words decide
little.  Similar texts get fingerprints that differ in few bits.

Everything here is a DataFrame expression.  Two vote counters share one long, so a text costs
64 column sums whatever its length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BITS = 128
RADIUS = 12  # of 128 bits
SPARE_BLOCKS = 3
BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Distinct lower-case words; a text without any has one empty word, which has no weight."""
    return F.array_distinct(F.split(F.lower(text), BLANKS))


def fingerprint_words(df: DataFrame, keys: Sequence[str], word: str = "word") -> DataFrame:
    """One row per ``keys`` with the fingerprint of its rows' words as longs ``high`` and ``low``.

    The halves of a long count the votes for bits i and i + 32 of a hash.  Words of one text
    weigh less than 2^31 together, so no counter runs into the next.
    """
    pair = F.lit((1 << 32) + 1)
    hashes = F.xxhash64(word), F.xxhash64(word, F.lit(1))
    votes = [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(pair) * F.col("weight")).alias(f"v{half}_{i}")
             for half, h in enumerate(hashes) for i in range(32)]
    counted = (df.withColumn("weight", F.coalesce(F.length(word), F.lit(0)).cast("bigint"))
               .groupBy(*keys).agg(F.sum("weight").alias("weight"), *votes))

    def bits(half: int) -> Column:
        yes = F.lit(0).cast("bigint")
        for i in range(32):
            count = F.col(f"v{half}_{i}")
            yes = yes.bitwiseOR(F.when(count.bitwiseAND(F.lit((1 << 32) - 1)) * 2 > F.col("weight"), F.lit(1 << i)).otherwise(F.lit(0)))
            yes = yes.bitwiseOR(F.when(F.shiftrightunsigned(count, 32) * 2 > F.col("weight"),
                                       F.shiftleft(F.lit(1).cast("bigint"), i + 32)).otherwise(F.lit(0)))
        return yes

    return counted.select(*keys, bits(0).alias("high"), bits(1).alias("low"))


def as_text(high: Column, low: Column) -> Column:
    """The 32 hexadecimal digits of a fingerprint."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def differing_bits(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def _with_successors(docs: DataFrame) -> DataFrame:
    """Rows (block, place, own, doc_id, text) in order of id within blocks of near ids.

    After its own rows each block holds a copy of the next block's first one (own = false;
    the last block that of the first), so every document finds its successor in its block.
    Only the documents' texts are shuffled, once.  Rows without id come first; equal ids are
    ordered by text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("rank", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("double"))
    bounds = rows.approxQuantile("rank", [i / (4 * parts) for i in range(1, 4 * parts)], 1 / (16 * parts))
    splits = [-math.inf, *sorted(set(bounds or [0.0])), math.inf]
    blocks = Bucketizer(splits=splits, inputCol="rank", outputCol="block").transform(rows).drop("rank")
    ids = blocks.groupBy("block").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")).alias("first"))
    # One row per block: their number is set by the shuffle partitions, not by the documents.
    ring = Window.orderBy("block")
    every = Window.partitionBy()
    ids = ids.select(F.col("block").alias("home"), F.col("first.doc_id").alias("first"),
                     F.coalesce(F.lag("block").over(ring), F.max("block").over(every)).alias("before"))
    placed = blocks.join(F.broadcast(ids), F.col("block") == F.col("home"), "left")
    own, copy = F.struct(F.col("block"), F.lit(True).alias("own")), F.struct(F.col("before").alias("block"), F.lit(False).alias("own"))
    placed = placed.select("doc_id", "text", F.explode(F.when(F.col("doc_id").eqNullSafe(F.col("first")), F.array(own, copy))
                                                       .otherwise(F.array(own))).alias("at"))
    order = Window.partitionBy("block").orderBy(F.desc("own"), "doc_id", "text")
    return placed.select("at.*", "doc_id", "text").withColumn("place", F.row_number().over(order))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, as a measure of how stable they are.

    The edited text has its last quarter (rounded down) replaced by as many characters of the
    document with the next id, after the last that of the first.  ``docs`` has ``doc_id`` and
    ``text``; other columns are ignored, a null text counts as empty, repeated rows stay rows.
    Returns doc_id, n_chars, edited_sha256, both fingerprints and the share of equal bits
    between the document and its edited text (near_edited) and the next document (near_next).
    """
    order = Window.partitionBy("block").orderBy("place")
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    versions = (_with_successors(docs).withColumn("n_chars", F.length("text"))
                .withColumn("next", F.lead("text").over(order))
                .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars") - quarter),
                                               F.substring("next", F.lit(1), quarter))))
    keys = ["block", "place", "own", "doc_id", "n_chars", "edited_sha256"]
    versions = (versions.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
                .select(*keys, F.explode(F.array(
                    F.struct(F.lit(False).alias("is_edited"), words(F.col("text")).alias("words")),
                    F.struct(F.lit(True).alias("is_edited"), words(F.coalesce("edited", F.lit(""))).alias("words")))).alias("version"))
                .select(*keys, "version.is_edited", F.explode("version.words").alias("word")))
    prints = fingerprint_words(versions, [*keys, "is_edited"])
    sides = [F.max(F.when(F.col("is_edited") == edited, F.col(half))).alias(name)
             for edited, half, name in ((False, "high", "high"), (False, "low", "low"), (True, "high", "edited_high"), (True, "low", "edited_low"))]
    both = (prints.groupBy(*keys).agg(*sides)
            .withColumn("next_high", F.lead("high").over(order)).withColumn("next_low", F.lead("low").over(order)).where("own"))

    def likeness(high: str, low: str) -> Column:
        return 1 - differing_bits(F.col("high"), F.col("low"), F.col(high), F.col(low)) / BITS

    return both.select(
        "doc_id", F.col("n_chars").cast("bigint").alias("n_chars"), "edited_sha256",
        as_text(F.col("high"), F.col("low")).alias("fingerprint"), as_text(F.col("edited_high"), F.col("edited_low")).alias("edited_fingerprint"),
        likeness("edited_high", "edited_low").alias("near_edited"), likeness("next_high", "next_low").alias("near_next"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, high and low: the fingerprint of every text, null and empty ones all zeros.

    Ids are unique; texts of rows that share one are taken as one text.
    """
    return fingerprint_words(docs.select("doc_id", F.explode(words(F.coalesce("text", F.lit("")))).alias("word")), ["doc_id"])


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS, spare: int = SPARE_BLOCKS) -> DataFrame:
    """All fingerprints at most ``radius`` bits from a query: query_high, query_low, high, low, distance.

    The 128 bits are cut into radius + spare blocks.  Two fingerprints within the radius agree in
    at least ``spare`` of them, so a table for each choice of that many blocks, keyed by their
    bits, finds every such pair; a pair counts only in the first table where it agrees.  Both sides
    are taken as sets: copies share their fingerprint, and joining the result to the documents
    by it gives the documents.  More spare blocks mean more tables with fewer chance meetings.
    """
    count = radius + spare
    edges = [i * BITS // count for i in range(count + 1)]

    def block(i: int) -> Column:
        picked = []
        for name, start in (("high", 0), ("low", 64)):
            first, last = max(edges[i], start), min(edges[i + 1], start + 64)
            if first < last:
                mask = ((1 << (last - first)) - 1) << (first - start)
                picked.append(F.col(name).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
        return F.xxhash64(*picked)

    def tables(df: DataFrame) -> DataFrame:
        cut = df.select("high", "low").distinct().withColumn("blocks", F.array(*[block(i) for i in range(count)]))
        keys = F.array(*[F.struct(F.lit(t).alias("number"), F.xxhash64(*[F.col("blocks")[i] for i in chosen]).alias("key"))
                         for t, chosen in enumerate(combinations(range(count), spare))])
        return cut.select("high", "low", "blocks", F.explode(keys).alias("place")).select("high", "low", "blocks", "place.*")

    left = tables(queries).withColumnsRenamed({"high": "query_high", "low": "query_low", "blocks": "query_blocks"})
    met = left.join(tables(prints), ["number", "key"])
    distance = differing_bits(F.col("query_high"), F.col("query_low"), F.col("high"), F.col("low"))
    # The first table where a pair agrees is that of its first ``spare`` equal blocks.
    equal = F.filter(F.transform(F.arrays_zip("query_blocks", "blocks"), lambda both, i: F.when(both["query_blocks"] == both["blocks"], i)),
                     lambda i: i.isNotNull())
    first = F.array_join(F.slice(equal, 1, spare), ",")
    numbers = F.create_map(*[F.lit(x) for t, chosen in enumerate(combinations(range(count), spare)) for x in (",".join(map(str, chosen)), t)])
    return (met.withColumn("distance", distance).where(F.col("distance") <= radius).where(numbers[first] == F.col("number"))
            .select("query_high", "query_low", "high", "low", F.col("distance").cast("int").alias("distance")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table and of its edited texts."""
    return edited_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
