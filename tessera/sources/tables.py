"""Declared schemas of the job inputs and a loader for a folder of Parquet tables.

A data folder holds one ``<table>.parquet`` per input.  Reading with a declared
schema avoids an inference pass and makes a drifted column fail loudly instead of
silently changing a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # Review metadata: label -1 fake, 1 genuine; date compared as text.
    "review_meta": "user_id bigint, prod_id bigint, rating int, label int, date string",
    # Review bodies, joined to the metadata on (user_id, prod_id, date).
    "review_text": "user_id bigint, prod_id bigint, date string, review string",
    # One row per scheduled flight; _c2 is the export's empty trailing column.
    "flight_routes": ("origin string, dest string, fl_date date, carrier string, "
                      "flight_num int, _c2 string"),
    # Directed follower edges.
    "follows": "src bigint, dst bigint",
    # One whole book per row.
    "books": "book_id bigint, title string, text string",
    # Movie plot summaries; rows with equal movie_id are copies.
    "plots": "movie_id bigint, summary string",
    # User search input, one query per line.
    "search_queries": "query_id bigint, query string",
    # The fifteen-column airline tweet export.
    "airline_tweets": (
        "tweet_id bigint, airline_sentiment string, airline_sentiment_confidence double, "
        "negativereason string, negativereason_confidence double, airline string, "
        "airline_sentiment_gold string, name string, negativereason_gold string, "
        "retweet_count int, text string, tweet_coord string, tweet_created string, "
        "tweet_location string, user_timezone string"),
    # Live posts in arrival order; created_at is event time.
    "posts": ("post_id bigint, created_at timestamp, lang string, user_id bigint, "
              "text string, received_at timestamp"),
    # Score records as a message-topic consumer receives them.
    "score_messages": ("key binary, value binary, topic string, partition int, "
                       "offset bigint, timestamp timestamp, timestampType int"),
    # Word polarities for lexicon sentiment.
    "polarity_lexicon": "word string, polarity int",
    # Word-class tags and lemmas; a token may carry several tags.
    "word_lexicon": "token string, tag string, lemma string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
