"""Joins on keys that may hold any share of the rows.

A hash join brings all rows of a key into one task.  Here the rows of a hub (a key with
more than a set number of rows) are dealt to several slices, and the one value that belongs
to the key is copied to each.  There are at most ``rows / limit`` hubs, so their table is
small enough to send to every executor: a billion rows have a thousand hubs at the default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

HUB_ROWS = 1_000_000


def find_hubs(counts: DataFrame, key: str, count: str | Column, limit: int = HUB_ROWS,
              held: int | None = None) -> DataFrame | None:
    """Keys with more than ``limit`` rows and the slices they need: (key, slices); None without any.

    ``counts`` has one row per key with its number of rows.  Where the number of all rows,
    ``held``, is known and small, nothing is searched.
    """
    if held is not None and held <= limit:
        return None
    slices = F.ceil((F.col(count) if isinstance(count, str) else count) / limit).cast("int")
    hubs = counts.select(key, slices.alias("slices")).where("slices > 1")
    return None if hubs.isEmpty() else stored(hubs, "hubs")


def slice_rows(rows: DataFrame, hubs: DataFrame | None, key: str, by: str) -> DataFrame:
    """Add ``slice`` to the many rows of each key: 0, or for hubs one picked by hashing ``by``."""
    if hubs is None:
        return rows.withColumn("slice", F.lit(0))
    marked = rows.join(F.broadcast(hubs.toDF(key, "slices")), key, "left")
    return marked.withColumn("slice", F.when(F.col("slices").isNull(), 0).otherwise(F.pmod(F.hash(by), "slices"))).drop("slices")


def copy_to_slices(values: DataFrame, hubs: DataFrame | None, key: str) -> DataFrame:
    """Copy each key's values to all slices that hold its rows."""
    if hubs is None:
        return values.withColumn("slice", F.lit(0))
    marked = values.join(F.broadcast(hubs.toDF(key, "slices")), key, "left")
    return marked.withColumn("slice", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))).drop("slices")


def hub_join(rows: DataFrame, values: DataFrame, key: str, by: str, hubs: DataFrame | None) -> DataFrame:
    """Inner join of many rows per key with the key's values, hubs spread over several tasks."""
    return slice_rows(rows, hubs, key, by).join(copy_to_slices(values, hubs, key), [key, "slice"]).drop("slice")
