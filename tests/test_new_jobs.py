"""Trending words and stored events over several stream batches, chapters and new reviews."""

import datetime as dt
import os

import pandas as pd
import pytest

from tessera.plans import topics


def at(h, m):
    return pd.Timestamp(dt.datetime(2026, 3, 14, h, m, tzinfo=dt.timezone.utc))


def add_posts(folder, name, rows):
    df = pd.DataFrame(rows, columns=["post_id", "created_at", "lang", "user_id", "text", "received_at"])
    for c in ("created_at", "received_at"):
        df[c] = pd.to_datetime(df[c], utc=True).astype("datetime64[us, UTC]")
    df.to_parquet(folder / "posts.parquet" / name, index=False)


def test_chapters_and_their_topics(spark, tmp_path):
    story = " ".join(f"{theme}{end}" for theme in ("forest", "harbour", "engine") for end in ("abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx"))
    books = [(1, f"Title\nCHAPTER 1\n{story}\n  CHAPTER 9 \r\nCHAPTER two\nwalk in CHAPTER 3\nCHAPTER 4\n{story}"), (2, "no heading here"), (3, "intro\nCHAPTER 7")]
    df = spark.createDataFrame(books, "book_id long, text string")
    cut = {(r.book_id, r.chapter): r.text.strip() for r in topics.chapters(df).collect()}
    assert cut == {(1, 1): story, (1, 2): "CHAPTER two\nwalk in CHAPTER 3", (1, 3): story, (2, 1): "no heading here", (3, 1): ""}
    mixed = {(r.book_id, r.chapter): r for r in topics.mix_chapter_topics(df, str(tmp_path)).collect()}
    assert set(mixed) == set(cut) and mixed[1, 1].n_tokens == 24 and mixed[3, 1].n_tokens == 0
    assert all(len(r.topic_distribution) == 5 and sum(r.topic_distribution) == pytest.approx(1) for r in mixed.values())
    assert mixed[1, 1].topic_distribution == pytest.approx(mixed[1, 3].topic_distribution, abs=1e-6)
    assert sum(r.value.startswith("TOPIC:") for r in spark.read.text(str(tmp_path / "report")).collect()) == 5
