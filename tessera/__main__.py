"""Command-line entry for the whole jobs, in the shape of the original applications.

    python -m tessera rank-airports ROUTES_CSV OUT_DIR [--rounds 10]
    python -m tessera social-report EDGE_LIST OUT_DIR
    python -m tessera discover-topics BOOKS_DIR OUT_DIR
    python -m tessera detect-fake-reviews META_TSV TEXT_TSV WORD_LEXICON_PARQUET OUT_DIR
    python -m tessera search-movies PLOTS_TSV QUERIES_TXT OUT_DIR
    python -m tessera classify-tweets TWEETS_CSV OUT_DIR
    python -m tessera monitor-sentiment POSTS_DIR POLARITY_LEXICON_PARQUET OUT_DIR [--until-stopped]
    python -m tessera store-sentiment-events MESSAGES_DIR OUT_DIR [--until-stopped]
    python -m tessera query tessera.plans.routes:airport_degrees DATA_DIR OUT_DIR

Run it through ``spark-submit`` on a cluster; the session's own settings (master,
``spark.checkpoint.dir``, partition counts) are used as given.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tessera.session import DEFAULT_CONF, ensure_checkpoint_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import SCHEMAS


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("tessera")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tessera", description="Run a tessera job.")
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("rank-airports")
    s.add_argument("routes_csv"), s.add_argument("out_dir"), s.add_argument("--rounds", type=int, default=10)
    s = sub.add_parser("social-report")
    s.add_argument("edge_list"), s.add_argument("out_dir")
    s = sub.add_parser("discover-topics")
    s.add_argument("books_dir"), s.add_argument("out_dir")
    s = sub.add_parser("detect-fake-reviews")
    s.add_argument("meta_tsv"), s.add_argument("text_tsv"), s.add_argument("word_lexicon"), s.add_argument("out_dir")
    s = sub.add_parser("search-movies")
    s.add_argument("plots_tsv"), s.add_argument("queries_txt"), s.add_argument("out_dir")
    s = sub.add_parser("classify-tweets")
    s.add_argument("tweets_csv"), s.add_argument("out_dir")
    for name, inputs in (("monitor-sentiment", ("posts_dir", "polarity_lexicon")),
                         ("store-sentiment-events", ("messages_dir",))):
        s = sub.add_parser(name)
        for arg in inputs:
            s.add_argument(arg)
        s.add_argument("out_dir"), s.add_argument("--until-stopped", action="store_true")
    s = sub.add_parser("query")
    s.add_argument("function", help="module:function taking (spark, data_dir)")
    s.add_argument("data_dir"), s.add_argument("out_dir")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = _session()
    if args.job == "rank-airports":
        from tessera.plans.routes import rank_airports_job
        rank_airports_job(spark, args.routes_csv, args.out_dir, rounds=args.rounds)
    elif args.job == "social-report":
        from tessera.plans.social import social_report_job
        social_report_job(spark, args.edge_list, args.out_dir)
    elif args.job == "discover-topics":
        from tessera.plans.topics import discover_topics_job
        discover_topics_job(spark, args.books_dir, args.out_dir)
    elif args.job == "detect-fake-reviews":
        from tessera.plans.review_models import detect_fake_reviews_job
        lexicon = spark.read.schema(SCHEMAS["word_lexicon"]).parquet(args.word_lexicon)
        detect_fake_reviews_job(spark, args.meta_tsv, args.text_tsv, lexicon, args.out_dir)
    elif args.job == "search-movies":
        from tessera.plans.search import search_movies_job
        search_movies_job(spark, args.plots_tsv, args.queries_txt, args.out_dir)
    elif args.job == "classify-tweets":
        from tessera.plans.tweets import classify_tweets_df
        from tessera.sources.files import read_tweet_csv
        classify_tweets_df(read_tweet_csv(spark, args.tweets_csv), args.out_dir)
    elif args.job == "monitor-sentiment":
        from tessera.plans.sentiment import polarity_map
        from tessera.streaming.posts import monitor_sentiment_job
        posts = spark.readStream.schema(SCHEMAS["posts"]).parquet(args.posts_dir)
        lexicon = polarity_map(spark.read.schema(SCHEMAS["polarity_lexicon"]).parquet(args.polarity_lexicon))
        monitor_sentiment_job(posts, lexicon, args.out_dir, available_now=not args.until_stopped)
        if args.until_stopped:
            spark.streams.awaitAnyTermination()
    elif args.job == "store-sentiment-events":
        from tessera.streaming.messages import store_events_job
        records = spark.readStream.schema(SCHEMAS["score_messages"]).parquet(args.messages_dir)
        store_events_job(records, args.out_dir, available_now=not args.until_stopped)
        if args.until_stopped:
            spark.streams.awaitAnyTermination()
    elif args.job == "query":
        module_name, func_name = args.function.split(":")
        query = getattr(importlib.import_module(module_name), func_name)
        write_table(query(spark, args.data_dir), args.out_dir)


if __name__ == "__main__":
    main()
