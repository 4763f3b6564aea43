"""Lookup tables of words (lexicons) as constant columns.

A lexicon is looked up once per token inside array expressions; as a constant column it
travels with the plan to every task, works in streaming plans, and needs no join and
regrouping of exploded tokens.  Spark searches a map from front to back, so the entries
are spread over many small maps by the hash of their word.  The table is gathered once,
with a bound on its size: a larger one raises instead of swamping the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LEXICON_ENTRIES = 1_000_000
ENTRIES_PER_MAP = 4


def _map_of(word: Column, maps: Column | int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(maps) if isinstance(maps, int) else maps).cast("int")


def lexicon_maps(df: DataFrame, key: str, value: Column | str,
                 max_entries: int = MAX_LEXICON_ENTRIES) -> Column:
    """A constant ``array<map<key, value>>`` column built from a unique-keyed table of words.

    Read it with ``look_up``.  It is shipped as one JSON literal that Spark parses once while planning.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    pairs = df.select(F.col(key).alias("k"), value_col.alias("v")).where(F.col("k").isNotNull())
    n = pairs.count()
    if n > max_entries:
        raise ValueError(f"lexicon has {n} entries, more than {max_entries}; "
                         "split it or raise max_entries for this lookup")
    maps = [{} for _ in range(max(1, n // ENTRIES_PER_MAP))]
    for row in pairs.withColumn("at", _map_of(F.col("k"), len(maps))).collect():
        maps[row["at"]][row["k"]] = row["v"]
    value_type = pairs.schema["v"].dataType.simpleString()
    return F.from_json(F.lit(json.dumps(maps, ensure_ascii=False)), f"array<map<string,{value_type}>>")


def look_up(maps: Column, word: Column) -> Column:
    """The value of ``word`` in the column that ``lexicon_maps`` made, or null."""
    return F.try_element_at(F.get(maps, _map_of(word, F.size(maps))), word)


def gather_lexicon(df: DataFrame, key: str, values: list[str], max_entries: int) -> dict | None:
    """``{key: (values...)}`` of a unique-keyed table, or None if it has more than ``max_entries`` rows."""
    rows = df.select(key, *values).where(F.col(key).isNotNull()).limit(max_entries + 1).collect()
    return None if len(rows) > max_entries else {r[key]: tuple(r[v] for v in values) for r in rows}
