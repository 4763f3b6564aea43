"""Consecutive ids and running totals computed per partition equal a global ordering."""

import random

from pyspark.sql import functions as F

from tessera.operators.relational import assign_ids, running_totals, top_k_per_group


def test_assign_ids_follow_total_order(spark):
    rnd = random.Random(5)
    rows = [(f"t{i:04d}", rnd.randrange(20)) for i in range(500)]
    df = spark.createDataFrame(rows, "term string, n bigint").repartition(7)
    got = {r.term: r.pos for r in assign_ids(df, [F.col("n").desc(), F.col("term").asc()], "pos").collect()}
    want = {t: i for i, (t, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_running_totals_match_prefix_sums(spark):
    rows = [(float(i), i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "s double, pos bigint").repartition(5)
    got = {r.s: r.cum_pos for r in running_totals(df, [F.col("s").desc()], ["pos"]).collect()}
    total, want = 0, {}
    for s, p in sorted(rows, key=lambda r: -r[0]):
        total += p
        want[s] = total
    assert got == want


def test_top_k_per_group_keeps_k_best(spark):
    rows = [("a", i, float(i % 7)) for i in range(50)] + [("b", 1, 1.0)]
    df = spark.createDataFrame(rows, "g string, movie_id bigint, score double")
    got = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("movie_id").asc()], 3).collect()
    assert sorted((r.g, r.rank, r.movie_id) for r in got) == [
        ("a", 1, 6), ("a", 2, 13), ("a", 3, 20), ("b", 1, 1)]


def test_project_columns_keep_rename_drop(spark):
    from tessera.operators.relational import project_columns
    df = spark.createDataFrame([(1, "x", None)], "ORIGIN int, DEST string, _c2 string")
    out = project_columns(df, drop=["_c2"], rename={"ORIGIN": "origin", "DEST": "dest"})
    assert out.columns == ["origin", "dest"] and out.first() == (1, "x")
