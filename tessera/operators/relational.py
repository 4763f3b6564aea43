"""Relational building blocks shared by the jobs: projection, class shares, ranking,
top-k and consecutive ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def project_columns(df: DataFrame, keep: list[str] | None = None,
                    rename: dict[str, str] | None = None,
                    drop: list[str] | None = None) -> DataFrame:
    """Select, rename and drop columns in one step."""
    out = df
    if drop:
        out = out.drop(*drop)
    if keep:
        out = out.select(*keep)
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per class, the total and each class's share.

    The per-class counts are a tiny aggregate (one row per class), so the total is
    taken over them with an unpartitioned window rather than a second pass.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("total", total)
            .withColumn("share", F.col("n") / F.col("total")))


def top_k(df: DataFrame, order: list[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans this as a per-partition top-k
    followed by a merge of ``k`` rows per partition."""
    return df.orderBy(*_cols(order)).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column | str], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The best ``k`` rows of every group, numbered 1..k.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit before
    the shuffle, so a hot group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def assign_ids(df: DataFrame, order: list[Column | str], id_col: str = "id",
               start: int = 0, keep_input_order: bool = False) -> DataFrame:
    """Consecutive ids ``start, start+1, ...`` following a total order.

    The rows are range-partitioned and sorted, every partition is counted, and a
    row's id is its partition's offset plus its position inside it, so no single
    task ever sees all rows.  The sorted rows are checkpointed first, which pins
    partitions and positions so ids stay the same if a task is retried.
    ``keep_input_order`` breaks remaining ties by the input's own row order.
    """
    order_cols = _cols(order)
    data = df
    if keep_input_order:
        data = data.withColumn("_input_seq", F.monotonically_increasing_id())
        order_cols = order_cols + [F.col("_input_seq")]
    ranked = (data.repartitionByRange(*order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_pos"), _POS_BITS)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    within = F.col("_pos").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    out = (ranked.withColumn("_part", part)
           .join(F.broadcast(offsets), "_part")
           .withColumn(id_col, F.lit(start) + F.col("_offset") + within)
           .drop("_part", "_offset", "_pos"))
    if keep_input_order:
        out = out.drop("_input_seq")
    return out


def running_totals(df: DataFrame, order: list[Column | str], sum_cols: list[str],
                   prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``sum_cols`` along a total order.

    Like ``assign_ids``: range-partition and sort, checkpoint, sum every partition,
    and add each partition's offset to the running sums inside it.
    """
    order_cols = _cols(order)
    ranked = (df.repartitionByRange(*order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_pos"), _POS_BITS)
    per_part = ranked.groupBy(part.alias("_part")).agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                   for c in sum_cols])
    upto = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    return (ranked.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .select(*df.columns,
                    *[(F.col(f"_o_{c}") + F.sum(c).over(upto)).alias(prefix + c) for c in sum_cols]))



def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin over the cluster when they arrive in fewer partitions
    than it has cores (a small single-file input gives one task), so per-row CPU
    work such as regular expressions and tokenizing runs everywhere.  Inputs that
    already come in enough partitions, and streams, are returned as they are.
    Use it on tables as read: asking a join for its partitions would run the join.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
