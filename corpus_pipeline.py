"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data folder) and returns what it keeps, with the columns of
``documents``; the last returns packed sequences with their text.  ``run`` writes each stage's result as
Parquet below the shared checkpoint folder and reads it again, so a lost executor never
sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, line_dedup, ngram_join, packing, quality_rules
from tessera.session import work_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document whole, beside row_key, which tells it apart even if ids are null or the same."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text", F.struct("*").alias("document"))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    packed = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return quality_rules.judge(packed, labels).where("kept").select("document.*")


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share, where they come with a text of their own.

    A document that would lose over half of its text is no text with added lines but one of
    many copies.  It stays whole, so that the next stage can keep one of them; otherwise all
    copies would lose what they share.  Of rows with the same id and text one stays.
    """
    extra = [c for c in docs.columns if c not in ("text", "n_chars")]
    # Inside a struct, no column of the documents can clash with those that the operator adds.
    packed = docs.select("text", F.struct("text", *extra).alias("document"))
    stripped = line_dedup.drop_common_lines(packed)
    whole = F.coalesce(F.col("document.text"), F.lit(""))
    kept = stripped.select(F.when(F.length("text") * 2 < F.length(whole), whole).otherwise(F.col("text")).alias("text"),
                           *[F.col("document").getField(c).alias(c) for c in extra]).where(F.length("text") > 0)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns).dropDuplicates(["doc_id", "text"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near-copies; one without id only if none has any."""
    keyed = _keyed(docs)
    groups = ngram_join.near_copy_groups(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    kept = (groups.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", "doc_id"), "row_key")
            .groupBy("component_id").agg(first).select("first.row_key"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("document.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = _keyed(docs)
    leaks = decontamination.find_leaks(keyed.select(F.col("row_key").alias("doc_id"), "text"),
                                       spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select("document.*")


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences; each piece has its part of the text as UTF-8 ``bytes``."""
    keyed = _keyed(docs)
    packed = packing.pack_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    pieces = packed.select("sequence_id", "capacity", "used", F.posexplode("pieces").alias("place", "piece")).withColumn("row_key", F.col("piece.doc_id"))
    texts = keyed.select("row_key", "doc_id", F.col("text").cast("binary").alias("text")).dropDuplicates(["row_key"])
    part = F.substring("text", (F.col("piece.start") + 1).cast("int"), F.col("piece.length").cast("int"))
    filled = pieces.join(texts, "row_key").select("sequence_id", "capacity", "used", F.struct(
        "place", "doc_id", "piece.start", "piece.length", part.alias("bytes")).alias("piece"))
    return (filled.groupBy("sequence_id", "capacity", "used").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
            .withColumn("pieces", F.transform("pieces", lambda piece: piece.dropFields("place"))))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_common_lines),
    ("near-copies", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
