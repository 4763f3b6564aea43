"""Finding benchmark items that leaked into documents: SimHash windows.

1. Wherever a document holds a run of five words of an item, the window of the item's
   size that would line up with it is cut out.  A window without any such run can't be
   similar, so nothing is lost.
2. Windows and items get 64-bit SimHash fingerprints.  Each fingerprint is cut into eight
   blocks; the index holds every item block with up to two bits changed, so it finds all
   fingerprints within 23 bits (of 24 changes, some block would have at most three; of 23,
   at most two).
3. What is found is verified: runs that window and item share against all runs of both,
   once counted plainly and once weighted by how few items hold them.  The higher share
   counts, so an item that stands in the benchmark twice is found as surely as any other.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.75
BLOCKS = 8
RADIUS = 23
FLIPS = [0] + [1 << a for a in range(8)] + [1 << a | 1 << b for a, b in combinations(range(8), 2)]
BROADCAST_ROWS = 1_000_000
SPACE = " \t\n\x0b\x0c\r"


def _words(text: str) -> Column:
    bare = F.btrim(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), F.lit(SPACE))
    return F.split(bare, "[\\x20\\x09-\\x0D]+")


def _run_hash(words: Column, at: Column) -> Column:
    return F.xxhash64(*(F.get(words, at + i) for i in range(SHINGLE)))


def _runs(words: str) -> Column:
    """Hashes of all runs of five words."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), lambda at: _run_hash(F.col(words), at))


def _simhash(runs: str) -> Column:
    """64 bits: for each, whether most of the runs' hashes have it set."""
    bit = lambda h, b: F.call_function("shiftright", h, b).bitwiseAND(F.lit(1).cast("long"))
    votes = lambda b: F.aggregate(runs, F.lit(0).cast("long"), lambda total, h: total + bit(h, b) * 2 - 1)
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
                       lambda made, b: F.shiftleft(made, 1).bitwiseOR(F.when(votes(b) > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")))


def _block(fingerprint: str, number: Column) -> Column:
    return F.call_function("shiftright", F.col(fingerprint), number * 8).bitwiseAND(F.lit(255).cast("long"))


def _bounded(df: DataFrame) -> DataFrame:
    """Stored; and sent to every task only if it has few rows."""
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Places where a benchmark item, or nearly so, stands in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored.  Case doesn't count.  Returns doc_id, item_id, at_word (of the most similar
    window, from 0), n_words and similarity.  Null and short texts hold nothing, and an
    item of under five words can't be told from chance and is never found.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = (benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") >= SHINGLE)
             .select("item_id", F.size("words").alias("n_words"), F.array_distinct(_runs("words")).alias("runs"), _runs("words").alias("all_runs"))
             .checkpoint())
    places = items.select("item_id", "n_words", F.posexplode("all_runs").alias("place", "run"))
    weights = places.groupBy("run").agg((1 / F.count_distinct("item_id")).alias("weight"))
    keys = _bounded(places.select("run", "place", "n_words").distinct())

    texts = docs.select("doc_id", _words("text").alias("words"))
    starts = texts.select("doc_id", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE, F.lit(0)))).alias("at"))
    hits = starts.select("doc_id", "words", "at", _run_hash(F.col("words"), F.col("at")).alias("run")).join(keys, "run")
    begin = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    windows = (hits.select("doc_id", begin.alias("at_word"), "n_words", F.slice("words", begin + 1, F.col("n_words")).alias("words"))
               .groupBy("doc_id", "at_word", "n_words").agg(F.first("words").alias("words"))
               .where(F.size("words") >= SHINGLE)
               .select("doc_id", "at_word", "n_words", F.array_distinct(_runs("words")).alias("runs")).checkpoint())

    number = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    marked = windows.select("*", _simhash("runs").alias("print")).checkpoint()
    probes = marked.select("doc_id", "at_word", "n_words", "print", number).withColumn("value", _block("print", F.col("block")))
    index = (items.select("item_id", "n_words", _simhash("runs").alias("item_print")).select("*", number)
             .select("item_id", "n_words", "item_print", "block", F.explode(F.array(*map(F.lit, FLIPS))).alias("flip"))
             .select("item_id", "n_words", "item_print", "block", _block("item_print", F.col("block")).bitwiseXOR(F.col("flip").cast("long")).alias("value")))
    near = (probes.join(_bounded(index), ["block", "value", "n_words"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("doc_id", "at_word", "n_words", "item_id").distinct())

    weighted = (places.select("item_id", "run").distinct().join(weights, "run").groupBy("item_id")
                .agg(F.map_from_entries(F.collect_list(F.struct("run", "weight"))).alias("weights"), F.sum("weight").alias("total")))
    shared = F.filter("runs", lambda run: F.map_contains_key("weights", run))
    common = F.aggregate(shared, F.lit(0.0), lambda total, run: total + F.element_at("weights", run))
    found = (near.join(marked.select("doc_id", "at_word", "n_words", "runs"), ["doc_id", "at_word", "n_words"]).join(_bounded(weighted), "item_id")
             .withColumn("similarity", F.greatest(common / (F.col("total") + F.size("runs") - F.size(shared)),
                                                  F.size(shared) / (F.size("weights") + F.size("runs") - F.size(shared)))))
    best = F.max_by(F.struct("at_word", "n_words", "similarity"), F.struct("similarity", -F.col("at_word")))
    return found.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
