"""Airline tweet sentiment: ingest, label index, words, hashed features, a tuned
three-class logistic regression with its metrics report, crowd-versus-gold
agreement, and a check of the lexicon scorer against the labels.

The classifier is a ``pyspark.ml`` pipeline (hashed word counts, multinomial
logistic regression) tuned by cross-validation on weighted F1; words are the
lower-cased pieces between white-space characters, stop words kept.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.duckdb_text import STOP_WORDS_LIST, WHITESPACE, sentence_scores_sql
from tessera.functions.text import remove_stop_words, split_words
from tessera.operators.metrics import accuracy_table, per_class_metrics, weighted_metrics
from tessera.plans.sentiment import polarity_map, post_score
from tessera.session import work_dir
from tessera.sources.files import read_tweet_csv
from tessera.sources.sinks import split_valid, write_lines, write_quarantine, write_table
from tessera.sources.tables import load_table

# Tuning grid of the tweet classifier: hashing width x regularization.
NUM_FEATURES_GRID = [10, 100, 1000]
REG_PARAM_GRID = [0.1, 0.01]
FOLDS = 6
MAX_ITER = 10

# Lexicon score (0..4) to sentiment class.
SCORE_CLASSES = {0: "negative", 1: "negative", 2: "neutral", 3: "positive", 4: "positive"}


def usable_tweets(tweets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tweets with text ``(tweet_id, airline_sentiment, text)`` and the rest."""
    valid, bad = split_valid(tweets, F.col("text").isNotNull())
    return valid.select("tweet_id", "airline_sentiment", "text"), bad


def label_index(tweets: DataFrame) -> DataFrame:
    """Class numbers by falling frequency, ties by class text: ``(airline_sentiment, n, label)``.

    The per-class counts are a handful of rows, so numbering them with a global
    window is cheap.
    """
    counts = (tweets.where(F.col("text").isNotNull() & F.col("airline_sentiment").isNotNull())
              .groupBy("airline_sentiment").agg(F.count(F.lit(1)).alias("n")))
    w = Window.orderBy(F.col("n").desc(), F.col("airline_sentiment").asc())
    return counts.withColumn("label", (F.row_number().over(w) - 1).cast("double"))


def with_words(df: DataFrame, text: str = "text") -> DataFrame:
    return df.withColumn("words", split_words(text))


def labelled_tweets(tweets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tweets with text and words plus their class index, and the class index table."""
    usable = usable_tweets(tweets)[0].where(F.col("airline_sentiment").isNotNull())
    index = label_index(usable)
    rows = with_words(usable).join(index.select("airline_sentiment", "label"), "airline_sentiment")
    return rows, index


def classifier_pipeline(num_features: int = 1000, reg_param: float = 0.001) -> tuple[Pipeline, HashingTF, LogisticRegression]:
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=MAX_ITER,
                            regParam=reg_param, family="multinomial")
    return Pipeline(stages=[hashing, lr]), hashing, lr


def tune_classifier(rows: DataFrame, folds: int = FOLDS, seed: int = 17,
                    parallelism: int | None = None):
    """Cross-validated grid search on weighted F1; the best setting is refitted on all rows."""
    pipeline, hashing, lr = classifier_pipeline()
    grid = (ParamGridBuilder().addGrid(hashing.numFeatures, NUM_FEATURES_GRID)
            .addGrid(lr.regParam, REG_PARAM_GRID).build())
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                  metricName="f1")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, seed=seed,
                        parallelism=parallelism or max(1, min(len(grid), 2 * rows.sparkSession.sparkContext.defaultParallelism)))
    model = cv.fit(rows)
    results = []
    for params, metric in zip(grid, model.avgMetrics):
        values = {p.name: v for p, v in params.items()}
        results.append((int(values["numFeatures"]), float(values["regParam"]), float(metric)))
    return model, results


def grid_table(spark: SparkSession, results: list[tuple[int, float, float]]) -> DataFrame:
    best = max(range(len(results)), key=lambda i: results[i][2])
    rows = [(nf, rp, f1, i == best) for i, (nf, rp, f1) in enumerate(results)]
    return spark.createDataFrame(rows, "num_features int, reg_param double, avg_f1 double, best boolean")


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(tweet_id, text, probability, prediction, label)`` for every row."""
    scored = model.transform(rows)
    return scored.select("tweet_id", "text", vector_to_array("probability").alias("probability"),
                         "prediction", "label")


def metrics_report(preds: DataFrame, index: DataFrame) -> DataFrame:
    """``(metric, class, value)``: accuracy, per-class and weighted precision,
    recall, false-positive rate and F1."""
    names = index.select(F.col("label").alias("l"), "airline_sentiment")
    named = (preds.join(names.withColumnRenamed("airline_sentiment", "truth"),
                        F.col("label") == F.col("l")).drop("l")
             .join(names.withColumnRenamed("airline_sentiment", "predicted"),
                   F.col("prediction") == F.col("l")).drop("l"))
    per = per_class_metrics(named, F.col("truth"), F.col("predicted"))
    acc = accuracy_table(named, F.col("truth"), F.col("predicted")).select(
        F.lit("accuracy").alias("metric"), F.lit("all").alias("class"), F.col("accuracy").alias("value"))
    per_rows = per.select("class", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ("precision", "recall", "false_positive_rate", "f1")])).alias("m")
    ).select("m.metric", "class", "m.value")
    weighted = weighted_metrics(per)
    w_rows = weighted.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in weighted.columns])).alias("m")
    ).select("m.metric", F.lit("all").alias("class"), "m.value")
    return acc.unionByName(per_rows).unionByName(w_rows)


def classify_tweets_df(tweets: DataFrame, out_dir: str, parallelism: int | None = None) -> DataFrame:
    """Drop and count tweets without text, tune and fit the classifier, and write
    the metrics report (training rows are also the evaluated rows)."""
    spark = tweets.sparkSession
    rows, index = labelled_tweets(tweets)
    rows = spark.read.parquet(write_table(rows, f"{out_dir}/rows"))
    dropped = usable_tweets(tweets)[1].count()
    spark.createDataFrame([(dropped,)], "null_text_tweets bigint").write.mode("errorifexists").parquet(
        f"{out_dir}/dropped_count")
    model, _ = tune_classifier(rows, parallelism=parallelism)
    report = spark.read.parquet(write_table(metrics_report(predictions(model.bestModel, rows), index),
                                            f"{out_dir}/metrics"))
    write_lines(report.select("metric", "class", F.concat_ws(" ", "metric", "class",
                                                             F.format_string("%.6f", "value")).alias("line")),
                f"{out_dir}/report", order_cols=["metric", "class"])
    return report


def ingest_airline_tweets_job(spark: SparkSession, tweets_csv: str, out_dir: str) -> DataFrame:
    """Read the fifteen-column tweet CSV, set aside tweets without text and store
    the columns the classifier uses."""
    valid, bad = usable_tweets(read_tweet_csv(spark, tweets_csv))
    write_quarantine(bad, f"{out_dir}/quarantine", "null text")
    return spark.read.parquet(write_table(valid, f"{out_dir}/tweets"))


# ---- queries over a folder of tables -------------------------------------------------

def _tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "airline_tweets")


def tweet_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_index(_tweets(spark, data_dir)).select("airline_sentiment", "n", "label")


def tweet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_words(_tweets(spark, data_dir).where(F.col("text").isNotNull()))
    return rows.select("tweet_id", "words", remove_stop_words("words").alias("filtered"))


def tweet_hashed_features(spark: SparkSession, data_dir: str, num_features: int = 1000) -> DataFrame:
    rows = with_words(_tweets(spark, data_dir).where(F.col("text").isNotNull()))
    hashed = HashingTF(inputCol="words", outputCol="f", numFeatures=num_features).transform(rows)
    return (hashed.select("tweet_id", F.posexplode(vector_to_array("f")).alias("bucket", "tf"))
            .where(F.col("tf") > 0).select("tweet_id", F.col("bucket").cast("int"), "tf"))


def tweet_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = labelled_tweets(_tweets(spark, data_dir))
    rows = rows.persist()
    _, results = tune_classifier(rows)
    rows.unpersist()
    return grid_table(spark, results)


def tweet_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = labelled_tweets(_tweets(spark, data_dir))
    rows = spark.read.parquet(write_table(rows, f"{work_dir(spark, 'tweet_predictions')}/rows"))
    model, _ = tune_classifier(rows)
    return predictions(model.bestModel, rows)


def classify_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_tweets_df(_tweets(spark, data_dir), work_dir(spark, "classify_tweets"))


def _gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tweets(spark, data_dir).where(F.col("airline_sentiment_gold").isNotNull())


def gold_agreement_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _gold_rows(spark, data_dir)
    return accuracy_table(rows, F.col("airline_sentiment_gold"), F.col("airline_sentiment"))


def gold_agreement_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _gold_rows(spark, data_dir)
    return per_class_metrics(rows, F.col("airline_sentiment_gold"), F.col("airline_sentiment"))


def gold_agreement_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _gold_rows(spark, data_dir)
    return weighted_metrics(per_class_metrics(rows, F.col("airline_sentiment_gold"),
                                              F.col("airline_sentiment")))


def lexicon_tweet_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the lexicon scorer's mapped classes."""
    lex = polarity_map(load_table(spark, data_dir, "polarity_lexicon"))
    scored = (_tweets(spark, data_dir).where(F.col("text").isNotNull())
              .withColumn("score", post_score("text", lex)).where(F.col("score").isNotNull()))
    mapping = F.create_map(*[x for k, v in SCORE_CLASSES.items() for x in (F.lit(k), F.lit(v))])
    predicted = mapping[F.col("score")]
    return per_class_metrics(scored, F.col("airline_sentiment"), predicted, with_fpr=False)


_PER_CLASS_SQL = """
pairs AS (SELECT t, p, count(*) AS n FROM rows GROUP BY t, p),
bt AS (SELECT t AS class, sum(n) AS support, sum(CASE WHEN t = p THEN n ELSE 0 END) AS tp FROM pairs GROUP BY t),
bp AS (SELECT p AS class, sum(n) AS predicted FROM pairs GROUP BY p),
per AS (SELECT bt.class, bt.support, bt.tp, coalesce(bp.predicted, 0) AS predicted,
               (SELECT sum(support) FROM bt) AS total FROM bt LEFT JOIN bp ON bt.class = bp.class),
m AS (SELECT class, support::BIGINT AS support,
             CASE WHEN predicted > 0 THEN tp::DOUBLE / predicted ELSE 0.0 END AS precision,
             tp::DOUBLE / support AS recall,
             CASE WHEN total - support > 0 THEN (predicted - tp)::DOUBLE / (total - support) ELSE 0.0 END
               AS false_positive_rate FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                ELSE 0.0 END AS f1 FROM m)
"""

_GOLD_ROWS = ("rows AS (SELECT airline_sentiment_gold AS t, airline_sentiment AS p FROM airline_tweets "
              "WHERE airline_sentiment_gold IS NOT NULL)")

# Reference SQL: agreement of the crowd label with the gold judgement.
GOLD_AGREEMENT_ACCURACY_SQL = """
SELECT count(*) AS n, coalesce(sum(CASE WHEN airline_sentiment_gold = airline_sentiment THEN 1 ELSE 0 END), 0)::BIGINT AS correct,
       CASE WHEN count(*) > 0 THEN sum(CASE WHEN airline_sentiment_gold = airline_sentiment THEN 1 ELSE 0 END)::DOUBLE / count(*) END AS accuracy
FROM airline_tweets WHERE airline_sentiment_gold IS NOT NULL
"""

# Reference SQL: per-gold-class precision, recall, false-positive rate and F1.
GOLD_AGREEMENT_PER_LABEL_SQL = ("WITH " + _GOLD_ROWS + ", " + _PER_CLASS_SQL +
                                " SELECT class, support, precision, recall, false_positive_rate, f1 FROM f")

# Reference SQL: support-weighted precision, recall, false-positive rate and F1.
GOLD_AGREEMENT_WEIGHTED_SQL = (
    "WITH " + _GOLD_ROWS + ", " + _PER_CLASS_SQL +
    " SELECT sum(precision * support) / sum(support) AS weighted_precision,"
    " sum(recall * support) / sum(support) AS weighted_recall,"
    " sum(false_positive_rate * support) / sum(support) AS weighted_false_positive_rate,"
    " sum(f1 * support) / sum(support) AS weighted_f1 FROM f")

# Reference SQL: sentiment classes by falling frequency.
TWEET_LABEL_INDEX_SQL = """
SELECT airline_sentiment, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, airline_sentiment) - 1)::DOUBLE AS label
FROM airline_tweets WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL GROUP BY airline_sentiment
"""

# Reference SQL: usable tweets (with text) and the classifier's columns.
INGEST_AIRLINE_TWEETS_SQL = ("SELECT tweet_id, airline_sentiment, text FROM airline_tweets "
                             "WHERE text IS NOT NULL")

# Reference SQL: lower-cased words split at each white-space character with only
# trailing empty pieces dropped, and the same words without stop words.
TWEET_TOKENS_SQL = f"""
WITH t AS (SELECT tweet_id, lower(text) AS lt, regexp_replace(lower(text), '{WHITESPACE}+$', '') AS st
           FROM airline_tweets WHERE text IS NOT NULL),
w AS (SELECT tweet_id, CASE WHEN lt = '' THEN [''] WHEN st = '' THEN []::VARCHAR[]
                            ELSE string_split_regex(st, '{WHITESPACE}') END AS words FROM t)
SELECT tweet_id, words, list_filter(words, lambda x: NOT list_contains({STOP_WORDS_LIST}, x)) AS filtered FROM w
"""

# Reference SQL: per-class precision, recall and F1 of the lexicon scorer's classes.
LEXICON_TWEET_AGREEMENT_SQL = (
    "WITH pol AS (SELECT map(list(word), list(polarity)) AS m FROM polarity_lexicon), "
    f"sc AS (SELECT airline_sentiment AS t, list_max({sentence_scores_sql('text', 'pol.m')}) AS score "
    "FROM airline_tweets, pol WHERE text IS NOT NULL), "
    "rows AS (SELECT t, CASE WHEN score <= 1 THEN 'negative' WHEN score = 2 THEN 'neutral' ELSE 'positive' END AS p "
    "FROM sc WHERE score IS NOT NULL), " + _PER_CLASS_SQL +
    " SELECT class, support, precision, recall, f1 FROM f")
