"""Hashed word buckets equal MurmurHash3 (x86, 32-bit, seed 42) of the UTF-8 bytes,
taken non-negative modulo the bucket count."""

import os
import struct
from collections import Counter

import pandas as pd

from tessera.plans import tweets


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed
    body = len(data) // 4 * 4
    for i in range(0, body, 4):
        k = struct.unpack("<I", data[i:i + 4])[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[body:]
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if tail:
        k ^= tail[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def java_split_words(text: str) -> list[str]:
    import re
    pieces = re.split(r"[ \t\n\r\f\x0b]", text.lower())
    if text.lower() == "":
        return [""]
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_hashed_buckets_match_murmur3(spark, small_dir):
    got = {}
    for r in tweets.tweet_hashed_features(spark, small_dir).collect():
        got.setdefault(r.tweet_id, Counter())[r.bucket] += r.tf
    raw = pd.read_parquet(os.path.join(small_dir, "airline_tweets.parquet"))
    raw = raw[raw.text.notna()].drop_duplicates("tweet_id")
    for tweet_id, text in zip(raw.tweet_id, raw.text):
        want = Counter(murmur3_32(w.encode("utf-8")) % 1000 for w in java_split_words(text))
        copies = sum(got[tweet_id].values()) / max(1, sum(want.values()))
        assert {b: c * copies for b, c in want.items()} == got[tweet_id]
