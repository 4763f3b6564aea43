"""A Merkle manifest of a dataset: one hash that vouches for every row, and a proof per row.

Rows of each language are the leaves of a binary hash tree in order of id; the roots of these
trees are the leaves of a last one.  The trees are walked by time-forward processing: every
node has a label (level, index), and a priority queue ordered by label hands the digests of
children to their parent, so a parent is reached when all it needs has arrived.  A second
sweep, in reverse order of labels, hands each node the siblings above it, down to the leaves.

A task holds one block of a tree at a time, up to ``2 ** HEIGHT`` neighbouring nodes and what
is between them and their common ancestor.  What leaves a block travels through Spark's sorted shuffle
to the next sweep, the part of the queue that may be larger than memory.  Each sweep is HEIGHT levels
tall: three of them reach the root over 2 ** 36 rows.
"""

from __future__ import annotations

import hashlib
import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

HEIGHT = 12
POSITION_BITS = 33  # of monotonically_increasing_id; the bits above hold the partition
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """Hash of a row's values, each with its length in bytes; a null is a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _sweep_up(leaves: dict[int, str], steps: int) -> tuple[dict[tuple[int, int], str], str]:
    """Digests of all nodes ``steps`` levels up from neighbouring leaves, and that of the last."""
    queue = [(0, index, leaf) for index, leaf in leaves.items()]
    heapq.heapify(queue)
    nodes = {}
    while True:
        level, index, own = heapq.heappop(queue)
        nodes[level, index] = own
        if level == steps:
            return nodes, own
        children = [own]
        if queue and queue[0][:2] == (level, index + 1):  # an even index comes first, so this is its sibling
            children.append(heapq.heappop(queue)[2])
            nodes[level, index + 1] = children[1]
        heapq.heappush(queue, (level + 1, index >> 1, digest(*children)))


def _sweep_down(nodes: dict[tuple[int, int], str], steps: int, path: str) -> dict[int, str]:
    """The path of every leaf: its siblings up to the top node, then that node's own ``path``."""
    top = max(nodes)
    queue = [(-top[0], -top[1], path)]
    paths = {}
    while queue:
        level, index, above = heapq.heappop(queue)
        level, index = -level, -index
        if level == 0:
            paths[index] = above
            continue
        left, right = (nodes.get((level - 1, 2 * index + side)) for side in (0, 1))
        heapq.heappush(queue, (1 - level, -2 * index, (f">{right} " if right else "= ") + above))
        if right:
            heapq.heappush(queue, (1 - level, -2 * index - 1, f"<{left} " + above))
    return paths


def _leaves(block: pd.DataFrame) -> tuple[dict[int, str], int]:
    return dict(zip(block["place"].tolist(), block["digest"])), int(block["steps"].iloc[0])


def _join_block(block: pd.DataFrame) -> pd.DataFrame:
    leaves, steps = _leaves(block)
    _, top = _sweep_up(leaves, steps)
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["block"].iloc[:1], "digest": [top],
                         "levels": block["levels"].iloc[:1] - steps})


def _split_block(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    leaves, steps = _leaves(block)
    nodes, _ = _sweep_up(leaves, steps)
    paths = _sweep_down(nodes, steps, above["path"].iloc[0])
    return block.assign(path=[paths[place] for place in block["place"]], top=above["top"].iloc[0])


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` (from 0, in ``order``) and the tree's ``levels``.

    A tree may hold any share of the rows: they are sorted by ranges, and a range's rows of a
    tree start where those of the ranges before it end.
    """
    position = F.monotonically_increasing_id()
    ranked = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("position", position).withColumn("part", F.shiftright("position", POSITION_BITS)).checkpoint())
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ranked.groupBy("part", "tree").agg(F.min("position").alias("start"), F.count("*").alias("n"))
            .select("part", "tree", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("size")))
    levels = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    return (ranked.join(runs, ["part", "tree"]).withColumn("place", F.col("position") + F.col("shift"))
            .withColumn("levels", levels).drop("part", "position", "shift", "size"))


def climb(nodes: DataFrame) -> list[DataFrame]:
    """From leaves (tree, place, digest, levels) to the root of each tree: the nodes between sweeps."""
    sweeps = []
    while True:
        nodes = nodes.withColumn("block", F.shiftright("place", HEIGHT)).withColumn("steps", F.least("levels", F.lit(HEIGHT))).checkpoint()
        sweeps.append(nodes)
        if not nodes.agg(F.max("levels")).first()[0]:
            return sweeps
        nodes = (nodes.select("tree", "place", "digest", "levels", "block", "steps").groupBy("tree", "block")
                 .applyInPandas(_join_block, "tree string, place bigint, digest string, levels int"))


def descend(sweeps: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their ``path`` to the top, given the (tree, path, top) that each tree's root gets."""
    tops = tops.withColumn("place", F.lit(0).cast("bigint"))
    for nodes in reversed(sweeps):
        schema = ", ".join(f"{name} {kind}" for name, kind in [*nodes.dtypes, ("path", "string"), ("top", "string")])
        above = tops.select("tree", F.col("place").alias("block"), "path", "top")
        tops = nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(_split_block, schema)
    return tops


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    def step(own: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(sibling.startswith("<"), F.concat(other, own)).otherwise(F.concat(own, other)), 256)
    return F.aggregate(F.filter(F.split(path, " "), lambda sibling: sibling != ""), leaf, step)


def manifest(docs: DataFrame) -> DataFrame:
    """Hash every row into one root, prove each against it, and test the proofs on altered rows.

    ``docs`` has the columns of FIELDS; others are ignored, and any value may be null.  Rows of
    equal id are ordered by their digests.  A row whose id has a checksum divisible by 7 is
    altered (n_chars + 1, a null stays) before its proof is tried, so ``verified`` is false for it.
    Returns doc_id, leaf, subroot (of its language), root, proof_sha256 (hash of the siblings
    on the way to the root), folded_root and verified.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    values = {name: F.col(name) for name in FIELDS}
    more = values | {"n_chars": (F.col("n_chars").cast("decimal(20,0)") + 1)}
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"),  # a missing language sorts before all others
        "doc_id", row_digest(*values.values()).alias("digest"),
        F.when(altered & F.col("n_chars").isNotNull(), row_digest(*more.values())).alias("altered"))
    # As text, ids pass through pandas unchanged even where some are missing.
    trees = climb(placed(leaves, ["doc_id", "digest"]).withColumn("doc_id", F.col("doc_id").cast("string")))
    roots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest")
    upper = climb(placed(roots, ["language"]))
    root = upper[-1].select("digest").first()
    tops = descend(upper, upper[-1].select("tree", F.lit("").alias("path"), F.lit("").alias("top")))
    tops = tops.select(F.col("language").alias("tree"), "path", F.col("digest").alias("top"))
    return (descend(trees, tops)
            .withColumn("folded_root", fold(F.coalesce("altered", "digest"), F.col("path")))
            .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.col("digest").alias("leaf"),
                    F.col("top").alias("subroot"), F.lit(root and root.digest).cast("string").alias("root"),
                    F.sha2(F.regexp_replace("path", "[<>= ]", ""), 256).alias("proof_sha256"), "folded_root")
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the ``documents`` table."""
    return manifest(spark.read.parquet(f"{data_dir}/documents.parquet"))
