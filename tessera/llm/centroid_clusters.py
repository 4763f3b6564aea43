"""Integer k-means over vectors: the same clusters on every run and every cluster size.

Vectors become integers first, so distances, sums and means are exact and don't depend on
the order in which partitions are added up.  Distances are SQL array functions against the
centroids as literals; a round moves only one row of column sums per cluster and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

CLUSTERS = 8
DIMENSIONS = 64
ROUNDS = 10
SCALE = 1024
SEED = 3
LARGEST_NORM = 2.0 ** 61  # twice the length of a longer vector has a square beyond a long

RESULT = ("vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
          "centroid_sha256 string")


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """Rows (vec_id, v) with v = floor(scale * x) of each component.

    Left out: vectors that are null, have another number of components or a null, NaN or
    infinite one, or are so long that distances to them don't fit a long.
    """
    embedding = F.col("embedding").cast("array<double>")
    # The array is only turned into integers once its components are known to be fit for it.
    norm = F.aggregate(embedding, F.lit(0.0), lambda total, x: total + (x * scale) * (x * scale))
    return (vectors.where((F.size(embedding) == dimensions) & (norm <= LARGEST_NORM))
            .select("vec_id", F.transform(embedding, lambda x: F.floor(x * scale)).alias("v")))


def nearest(v: str, centroids: Sequence[Sequence[int]]) -> Column:
    """The (distance, cluster) of the nearest centroid; of equally near ones the first."""
    table = F.expr("array(" + ", ".join("array(" + ", ".join(f"{x}L" for x in c) + ")" for c in centroids) + ")")

    def squared_distance(centroid: Column) -> Column:
        squares = F.zip_with(v, centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return F.array_min(F.transform(table, lambda centroid, number: F.struct(
        squared_distance(centroid).alias("distance"), number.alias("cluster"))))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes; one without id only if others run out."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [list(row.v) for row in vectors.orderBy(rank.asc_nulls_last(), "v").limit(clusters).select("v").collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid's vectors' mean, rounded down; a centroid without vectors stays."""
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    found = (vectors.select(nearest("v", centroids)["cluster"].alias("cluster"), "v")
             .groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect())
    moved = list(centroids)
    for cluster, n, *totals in found:
        moved[cluster] = [total // n for total in totals]
    return moved


def integer_clusters(vectors: DataFrame, clusters: int = CLUSTERS, dimensions: int = DIMENSIONS,
                     rounds: int = ROUNDS, seed: int = SEED, scale: int = SCALE) -> DataFrame:
    """Assign every usable vector (see ``integer_vectors``) to one of ``clusters`` centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored, repeated rows
    count each time.  Returns per vector its cluster, squared distance, the distances summed
    over its cluster and over all, and the hash of its centroid's comma-joined components.
    With fewer vectors than clusters, each starts a cluster; without any, the result is empty.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    whole = integer_vectors(vectors, dimensions, scale).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centroids = first_centroids(whole, clusters, seed)
        if not centroids:
            return spark.createDataFrame([], RESULT)
        for _ in range(rounds):
            before, centroids = centroids, moved_centroids(whole, centroids)
            if centroids == before:  # further rounds would change nothing
                break
        assigned = whole.select("vec_id", nearest("v", centroids).alias("near")).select("vec_id", "near.*").checkpoint()
    finally:
        whole.unpersist()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    per_cluster = F.lit([inertia.get(i, 0) for i in range(len(centroids))]).cast("array<bigint>")
    return assigned.select(
        "vec_id", F.col("cluster").cast("int").alias("cluster"), "distance",
        per_cluster[F.col("cluster")].alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        F.lit(digests)[F.col("cluster")].alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the ``embeddings`` table."""
    return integer_clusters(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
