"""Packing documents into training sequences: variable-capacity best fit.

Several sequence lengths are permitted, each with its cost.  Documents longer than the
longest one are cut into full sequences and a rest.  Then, longest piece first, each piece
goes into the open sequence it fills best.  If none has room, a new one is opened, of the
length that costs least for what it can expect to hold.  At the end every sequence shrinks to
the shortest permitted length that holds its contents.

Pieces are dealt to groups of a few thousand by hash, so that packing runs in parallel on
pieces of bounded number; a group wastes at most part of a sequence more than one large group.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITIES = (2048, 4096, 8192, 16384)
GROUP_PIECES = 4000
OVERHEAD = 256
ATTENTION = 32_768  # the length at which attention costs as much as all else

SEQUENCES = ("sequence_id string, capacity long, used long, "
             "pieces array<struct<doc_id: long, start: long, length: long>>")


def sequence_cost(capacity: int) -> float:
    """Cost of one sequence: a fixed part, its tokens, and attention between them."""
    return OVERHEAD + capacity + capacity ** 2 / ATTENTION


def pack_lengths(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES,
                 cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[int]]]:
    """Pack pieces, none longer than the largest capacity: (capacity, pieces) of each sequence."""
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    before = np.concatenate(([0], np.cumsum(falling)))
    room: list[tuple[int, int]] = []  # (space left, sequence), in order of space
    held: list[list[int]] = []
    for i, (piece, length) in enumerate(zip(order.tolist(), falling.tolist())):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            def worth(capacity: int) -> float:
                space = capacity - length  # the pieces still to come that would fit in it
                later = max(i + 1, int(np.searchsorted(-falling, -space)))
                return cost(capacity) / (length + min(space, int(before[-1] - before[later])) or 1)

            left, number = min((c for c in capacities if c >= length), key=worth), len(held)
            held.append([])
        held[number].append(piece)
        if left > length:
            insort(room, (left - length, number))
    used = [int(lengths[pieces].sum()) for pieces in held]
    return [(capacities[bisect_left(capacities, total)], pieces) for total, pieces in zip(used, held)]


def pack_documents(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES, length: Column | None = None,
                   cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """Lay documents out in training sequences of the permitted lengths.

    ``length`` is a document's number of tokens; by default its UTF-8 bytes, the tokens of a
    byte-level model.  Returns one row for each sequence: sequence_id, capacity, used, and
    its pieces as (doc_id, start, length) in tokens.  Every token of every document lies in
    exactly one piece.  Documents without tokens (null or empty text) are in none; rows with
    the same id are packed each on its own.
    """
    longest = max(capacities)
    length = F.octet_length(F.col("text").cast("string")) if length is None else length
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), length.cast("long").alias("n")).where("n > 0")
    pieces = sized.select("doc_id", "n", F.explode(F.sequence(F.lit(0).cast("long"), (F.col("n") - 1).cast("long"), F.lit(longest).cast("long"))).alias("start"))
    pieces = pieces.select("doc_id", "start", F.least(F.col("n") - F.col("start"), F.lit(longest)).alias("length"))
    groups = sized.select(F.sum(F.ceil(F.col("n") / longest))).first()[0] or 0
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(int(groups) // GROUP_PIECES + 1))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "length"], ignore_index=True)  # the same result on every run
        parts = rows[["doc_id", "start", "length"]].astype(object).where(rows.notna(), None).to_dict("records")
        made = pack_lengths(rows["length"].to_numpy(), capacities, cost)
        return pd.DataFrame({
            "sequence_id": [f"{key[0]}-{i}" for i in range(len(made))],
            "capacity": [capacity for capacity, _ in made],
            "used": [int(rows["length"].to_numpy()[held].sum()) for _, held in made],
            "pieces": [[parts[i] for i in held] for _, held in made]})

    return pieces.withColumn("packing_group", group).groupBy("packing_group").applyInPandas(pack, SEQUENCES)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
