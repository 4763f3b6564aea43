"""Community detection by modularity: Louvain levels with parallel moves.

In every round each vertex weighs its neighbours' communities by how much joining them would
raise modularity (Blondel et al., 2008).  As all look at the same state, half of the vertices, picked by
hash, hold still in each round, or neighbours would keep swapping places.  When few
still move, communities become the vertices of a smaller graph and the next level begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import undirected_pairs, vertex_ids
from tessera.operators.hubs import HUB_ROWS, find_hubs, hub_join
from tessera.session import sized_shuffles, stored

ROUNDS = 8
LEVELS = 10
SETTLED = 0.02  # share of vertices that may still want to move when a level ends


def _moves(links: DataFrame, state: DataFrame, hubs: DataFrame | None, total: float, turn: int) -> DataFrame:
    """One round over ``links`` (u, v, w) and ``state`` (id, community, degree).

    Every vertex has a link to itself; it has no say in where the vertex belongs, but makes
    its own community one of those to choose from.
    """
    weight = F.sum(F.when(F.col("u") != F.col("v"), F.col("w")).otherwise(0.0))
    near = (hub_join(links, state.select(F.col("id").alias("v"), "community"), "v", "u", hubs)
            .groupBy("u", "community").agg(weight.alias("w")))
    sizes = state.groupBy("community").agg(F.sum("degree").alias("size"))
    options = near.join(sizes, "community").join(state.select(F.col("id").alias("u"), F.col("community").alias("home"), "degree"), "u")
    at_home = F.col("community") == F.col("home")
    others = F.col("size") - F.when(at_home, F.col("degree")).otherwise(0)
    gain = F.col("w") - F.col("degree") * others / total
    # Equal gains go to the smaller id; a vertex leaves home only for a real gain.
    best = options.groupBy("u", "home", "degree").agg(
        F.max(F.struct(gain.alias("gain"), (-F.col("community")).alias("minus"))).alias("best"), F.max(F.when(at_home, gain)).alias("stay"))
    wants = F.col("best.gain") > F.col("stay") + 1e-9
    may_move = F.pmod(F.xxhash64("u", F.lit(turn)), F.lit(2)) == 0
    return best.select(F.col("u").alias("id"), F.when(wants & may_move, -F.col("best.minus")).otherwise(F.col("home")).alias("community"),
                       "degree", wants.alias("wants"))


def communities(edges: DataFrame, src: str = "src", dst: str = "dst", rounds: int = ROUNDS, levels: int = LEVELS,
                hub_rows: int = HUB_ROWS) -> DataFrame:
    """Divide a graph into groups that are linked more among themselves than by chance.

    Direction, repeats and self-loops don't count; ids are whole numbers, and rows with a null end are
    left out.  Returns (id, community), where community is the smallest id in it; a vertex
    without neighbours is one by itself.  Members of a community are always connected.
    """
    spark = edges.sparkSession
    pairs = undirected_pairs(edges, src, dst)
    one = F.lit(1.0).alias("w")
    links = pairs.select("u", "v", one).union(pairs.select(F.col("v"), F.col("u"), one))
    vertices = vertex_ids(edges, src, dst)
    links = stored(links.union(vertices.select(F.col("id"), F.col("id"), F.lit(0.0))))
    held, total = links.agg(F.count("*"), F.sum("w")).first()
    if not total:
        return vertices.withColumn("community", F.col("id"))
    members = links.where("u = v").select(F.col("u").alias("id"), F.col("v").alias("community"))
    quality = float("-inf")
    with sized_shuffles(spark, held):
        for level in range(levels):
            degrees = stored(links.groupBy("u").agg(F.sum("w").alias("degree"), F.count("*").alias("n")))
            hubs = find_hubs(degrees, "u", "n", hub_rows)
            state = degrees.select(F.col("u").alias("id"), F.col("u").alias("community"), "degree")
            for turn in range(rounds):
                state = stored(_moves(links, state, hubs, total, level * rounds + turn))
                count, moving = state.agg(F.count("*"), F.count_if("wants")).first()
                if moving <= SETTLED * count:
                    break
            places = state.select("id", "community")
            for end in "uv":
                links = hub_join(links, places.toDF(end, f"{end}_to"), end, "u" if end == "v" else "v", hubs)
            links = stored(links.groupBy(F.col("u_to").alias("u"), F.col("v_to").alias("v")).agg(F.sum("w").alias("w")))
            sums = links.groupBy("u").agg(F.sum("w").alias("all"), F.sum(F.when(F.col("u") == F.col("v"), F.col("w")).otherwise(0)).alias("inside"))
            after = sums.agg(F.sum(F.col("inside") / total - (F.col("all") / total) ** 2)).first()[0]
            if after <= quality + 1e-6:
                break  # this level's moves undid each other
            quality = after
            members = stored(members.join(places.toDF("community", "next"), "community").select("id", F.col("next").alias("community")))
    named = members.join(members.groupBy("community").agg(F.min("id").alias("least")), "community")
    return named.select("id", F.col("least").alias("community"))
