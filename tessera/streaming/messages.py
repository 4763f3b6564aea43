"""Score records from the message topic: decoding, quarantine, the stored event
table partitioned by topic and day, and the per-topic sentiment histogram.

A record is valid when its value is exactly 4 bytes holding a big-endian integer
in 0..4.  Keys decode as UTF-8 with malformed bytes replaced by U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.binary import bytes_to_int32
from tessera.session import work_dir
from tessera.streaming.runner import (append_to_folder, finish, read_latest_batch,
                                      rewrite_folder_each_batch, stream_table)

DEFAULT_TOPIC = "quellball-sentiment"
DEFAULT_WINDOW = "30 minutes"
_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def with_decoded(records: DataFrame) -> DataFrame:
    """Add ``text``, ``message``, ``sentiment`` and the ``valid`` flag."""
    score = bytes_to_int32("value")
    return (records
            .withColumn("text", F.make_valid_utf8(F.col("key").cast("string")))
            .withColumn("message", score)
            .withColumn("sentiment", score)
            .withColumn("valid", F.coalesce(score.between(0, 4), F.lit(False))))


def valid_records(records: DataFrame) -> DataFrame:
    return (with_decoded(records).where("valid")
            .select("topic", "partition", "offset", "timestamp", "text", "message", "sentiment"))


def invalid_records(records: DataFrame) -> DataFrame:
    return with_decoded(records).where(~F.col("valid")).drop("text", "message", "sentiment", "valid")


def decoded_events(records: DataFrame) -> DataFrame:
    """Valid records as stored events with the UTC date of their send time."""
    return (valid_records(records).withColumn("date", utc_date("timestamp"))
            .select("topic", "date", "partition", "offset", "timestamp", "text", "sentiment"))


def subscribe(spark: SparkSession, topic: str, servers: str) -> DataFrame:
    """Consume a message topic with the record schema of the file feed."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load()
            .select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType"))


def store_events_job(records: DataFrame, out_dir: str, available_now: bool = True,
                     every: str = "5 seconds") -> dict[str, str]:
    """Store valid events partitioned by topic and date and quarantine the rest.

    Both outputs are file sinks with their own checkpoints: after a stop the
    job resumes from the last committed batch, so no record is lost or stored twice.
    """
    paths = {"events": f"{out_dir}/events", "quarantine": f"{out_dir}/quarantine"}
    started = [
        append_to_folder(decoded_events(records), paths["events"], f"{out_dir}/_checkpoints/events",
                         available_now, every, partition_by=["topic", "date"]),
        append_to_folder(invalid_records(records), paths["quarantine"],
                         f"{out_dir}/_checkpoints/quarantine", available_now, every),
    ]
    if available_now:
        finish(*started)
    return paths


def message_histogram_stream(records: DataFrame, topic: str = DEFAULT_TOPIC,
                             width: str = DEFAULT_WINDOW) -> DataFrame:
    """Valid records of ``topic`` per ``width`` window of send time and sentiment."""
    valid = valid_records(records).where(F.col("topic") == topic)
    counts = valid.groupBy(F.window("timestamp", width).alias("w"), "sentiment")
    return counts.agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sentiment", "n")


# ---- queries over a folder of tables -------------------------------------------------

def decode_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "decode_score_messages")
    records = stream_table(spark, data_dir, "score_messages")
    finish(append_to_folder(valid_records(records), f"{out}/events", f"{out}/_checkpoints/events"),
           append_to_folder(invalid_records(records), f"{out}/quarantine", f"{out}/_checkpoints/quarantine"))
    return spark.read.parquet(f"{out}/events")


def store_sentiment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "store_sentiment_events")
    paths = store_events_job(stream_table(spark, data_dir, "score_messages"), out)
    return spark.read.parquet(paths["events"]).select(
        "topic", "date", "partition", "offset", "timestamp", "text", "sentiment")


def message_sentiment_histogram(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    out = work_dir(spark, "message_sentiment_histogram")
    hist = message_histogram_stream(stream_table(spark, data_dir, "score_messages"), topic)
    finish(rewrite_folder_each_batch(hist, f"{out}/histogram", f"{out}/_checkpoint"))
    return read_latest_batch(spark, f"{out}/histogram")



_VALID_SQL = """
valid AS (SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
                 decode(key) AS text, ('0x' || hex(value))::BIGINT::INTEGER AS sentiment
          FROM score_messages WHERE octet_length(value) = 4 AND ('0x' || hex(value))::BIGINT <= 4)
"""

# Reference SQL: valid score records decoded into message and sentiment.
DECODE_SCORE_MESSAGES_SQL = ("WITH " + _VALID_SQL + " SELECT topic, \"partition\", \"offset\", \"timestamp\", "
                             "text, sentiment AS message, sentiment FROM valid")

# Reference SQL: the stored events, with the UTC day of the send time.
STORE_SENTIMENT_EVENTS_SQL = ("WITH " + _VALID_SQL + " SELECT topic, \"timestamp\"::DATE AS date, \"partition\", "
                              "\"offset\", \"timestamp\", text, sentiment FROM valid")

# Reference SQL: valid records of the default topic per 30-minute send-time window.
MESSAGE_SENTIMENT_HISTOGRAM_SQL = (
    "WITH " + _VALID_SQL + ", w AS (SELECT sentiment, "
    "to_timestamp(floor(epoch(\"timestamp\") / 1800) * 1800) AS ws FROM valid "
    "WHERE topic = 'quellball-sentiment') "
    "SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws) + INTERVAL 30 MINUTE AS window_end, "
    "sentiment, count(*) AS n FROM w GROUP BY ws, sentiment")
