"""Fake-review data preparation: labelled reviews, cleaned tokens, lemmas,
bigrams, class rebalancing, train/test split and simple rating baselines.

Labelled reviews are the inner join of metadata and bodies on reviewer, product
and exact date text.  Fake (-1) is recoded 0 and genuine (1) stays 1; the model's
positive class is genuine.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.lexicon import gather_lexicon
from tessera.functions.duckdb_text import clean_tokens_sql, sentence_scores_sql
from tessera.functions.text import clean_tokens, ngrams
from tessera.operators.metrics import confusion_counts, hard_prediction_metrics, score_curve_areas
from tessera.operators.relational import class_balance, spread_rows
from tessera.plans.sentiment import polarity_map, post_score
from tessera.operators.sampling import bernoulli_sample, random_split_column, rebalance, shuffle_rows
from tessera.sources.files import read_tsv
from tessera.sources.sinks import split_valid, write_quarantine, write_table
from tessera.sources.tables import SCHEMAS, load_table

REVIEW_KEY = ["user_id", "prod_id", "date"]
REVIEW_COLUMNS = ["user_id", "prod_id", "date", "rating", "label", "review"]

# Word class of a Penn-style tag, by the tag's first letter; anything else is a noun.
WORD_CLASS_BY_TAG_INITIAL = {"J": "adjective", "N": "noun", "V": "verb", "R": "adverb"}

# Word lexicons up to this size go to every executor whole; larger ones are joined.
SHIPPED_ENTRIES = 100_000


def join_reviews(meta: DataFrame, text: DataFrame) -> DataFrame:
    """Inner join on reviewer, product and exact date text; repeated keys multiply
    and null keys never match."""
    return meta.join(text, REVIEW_KEY, "inner")


def recode_label(label: str = "label"):
    """Fake (-1) becomes 0 and genuine (1) stays 1."""
    return F.when(F.col(label) == -1, F.lit(0)).otherwise(F.col(label)).cast("int")


def labelled_reviews(meta: DataFrame, text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Joined rows with a usable label and body, label recoded (0 fake, 1 genuine),
    and the other joined rows for the quarantine."""
    joined = join_reviews(meta, text)
    valid, bad = split_valid(joined, F.col("label").isin(-1, 1) & F.col("review").isNotNull())
    recoded = valid.select(
        "user_id", "prod_id", "date", "rating",
        recode_label("label").alias("label"),
        "review")
    return recoded, bad


def review_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_rows(load_table(spark, data_dir, "review_text"))


def review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    meta = load_table(spark, data_dir, "review_meta")
    return labelled_reviews(meta, review_bodies(spark, data_dir))[0]


def review_tokens(reviews: DataFrame) -> DataFrame:
    """Cleaned tokens of every review with a body."""
    return reviews.where(F.col("review").isNotNull()).withColumn("tokens", clean_tokens("review"))


def first_tags(lexicon: DataFrame) -> DataFrame:
    """Each token's smallest tag and that row's lemma."""
    return lexicon.groupBy("token").agg(F.min("tag").alias("tag"), F.min_by("lemma", "tag").alias("lemma"))


def word_class_of(tag: str | None) -> str:
    """Word class from a tag's first letter; no tag or another letter is a noun."""
    return WORD_CLASS_BY_TAG_INITIAL.get(tag[:1], "noun") if tag else "noun"


def _lemmas_by_join(df: DataFrame, entries: DataFrame, tokens: str) -> DataFrame:
    """``add_lemmas`` for a lexicon of any size: each different token list is looked up by a join."""
    initials = F.create_map(*(F.lit(x) for pair in WORD_CLASS_BY_TAG_INITIAL.items() for x in pair))
    known = entries.select(F.col("token").alias("_token"), "lemma",
                           F.coalesce(F.try_element_at(initials, F.substring("tag", 1, 1)), F.lit("noun")).alias("class"))
    lists = df.select(F.col(tokens).alias("_list")).distinct()
    found = (lists.select("_list", F.posexplode("_list").alias("_at", "_token")).join(known, "_token", "left")
             .groupBy("_list").agg(F.sort_array(F.collect_list(F.struct(
                 "_at", F.coalesce("class", F.lit("noun")).alias("class"),
                 F.when(F.col("class").isNull(), F.col("_token")).otherwise(F.col("lemma")).alias("lemma")))).alias("_lex")))
    empty = F.when(F.col(tokens).isNotNull(), F.array().cast("array<string>"))
    return (df.join(found, F.col(tokens) == F.col("_list"), "left")
            .withColumn("word_classes", F.coalesce("_lex.class", empty))
            .withColumn("lemmas", F.coalesce("_lex.lemma", empty)).drop("_list", "_lex"))


def add_lemmas(df: DataFrame, lexicon: DataFrame, tokens: str = "tokens",
               shipped_entries: int = SHIPPED_ENTRIES) -> DataFrame:
    """Add ``word_classes`` and ``lemmas`` for a token array, in token order.

    A token's word class comes from its smallest tag's initial (J adjective,
    N noun, V verb, R adverb, anything else or no tag noun); its lemma is that
    lexicon row's lemma, or the token itself.  A lexicon of at most ``shipped_entries``
    tokens goes once to every executor as a hash table, and tokens are looked up in Arrow
    batches inside each task, with no shuffle.  A larger one is joined.
    """
    entries = first_tags(lexicon)
    table = gather_lexicon(entries, "token", ["tag", "lemma"], shipped_entries)
    if table is None:
        return _lemmas_by_join(df, entries, tokens)
    shared = df.sparkSession.sparkContext.broadcast(
        {tok: (word_class_of(tag), lemma) for tok, (tag, lemma) in table.items()})

    @F.pandas_udf("struct<word_classes: array<string>, lemmas: array<string>>")
    def lookup(batch: pd.Series) -> pd.DataFrame:
        known = shared.value
        classes, lemmas = [], []
        for toks in batch:
            if toks is None:
                classes.append(None)
                lemmas.append(None)
                continue
            found = [known.get(t) for t in toks]
            classes.append([f[0] if f else "noun" for f in found])
            lemmas.append([f[1] if f else t for f, t in zip(found, toks)])
        return pd.DataFrame({"word_classes": classes, "lemmas": lemmas})

    looked = lookup(F.col(tokens))
    return (df.withColumn("_lex", looked)
            .withColumn("word_classes", F.col("_lex.word_classes"))
            .withColumn("lemmas", F.col("_lex.lemmas")).drop("_lex"))


def add_bigrams(df: DataFrame, lemmas: str = "lemmas") -> DataFrame:
    return df.withColumn("bigrams", ngrams(lemmas, 2))


def rebalance_reviews_df(reviews: DataFrame, ratio: float = 2.0, threshold: float = 0.6,
                         seed: int = 7, keep_ordinal: bool = False) -> DataFrame:
    return rebalance(reviews, "label", REVIEW_KEY, ["rating", "label", "review"],
                     ratio=ratio, threshold=threshold, seed=seed, keep_ordinal=keep_ordinal)


def split_reviews_df(reviews: DataFrame, train_fraction: float = 0.7, seed: int = 100) -> DataFrame:
    return random_split_column(reviews, REVIEW_KEY, ["rating", "label", "review"],
                               train_fraction=train_fraction, seed=seed)


def prepare_reviews_df(reviews: DataFrame, lexicon: DataFrame, seed: int = 7) -> DataFrame:
    """Rebalanced, cleaned and lemmatized reviews in random order."""
    balanced = rebalance_reviews_df(reviews, seed=seed, keep_ordinal=True)
    prepared = add_lemmas(review_tokens(balanced), lexicon)
    shuffled = shuffle_rows(prepared, REVIEW_KEY, ["rating", "label", "review"], seed=seed)
    return shuffled.select("user_id", "prod_id", "date", "label", "tokens", "lemmas")


def ingest_reviews_job(spark: SparkSession, meta_tsv: str, text_tsv: str, out_dir: str,
                       escaped: bool = False) -> DataFrame:
    """Read both tab-separated inputs, join, recode labels and store the labelled
    review table, with unusable joined rows in a quarantine."""
    meta = read_tsv(spark, meta_tsv, SCHEMAS["review_meta"], escaped)
    text = read_tsv(spark, text_tsv, SCHEMAS["review_text"], escaped)
    valid, bad = labelled_reviews(meta, text)
    write_quarantine(bad, f"{out_dir}/quarantine",
                     F.when(F.col("review").isNull(), "null review").otherwise("bad label"))
    return spark.read.parquet(write_table(valid, f"{out_dir}/reviews"))


# ---- queries over a folder of tables -------------------------------------------------

def review_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_balance(review_rows(spark, data_dir), "label").select(
        "label", "n", "total", "share")


def clean_review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    text = review_bodies(spark, data_dir)
    return review_tokens(text).select("user_id", "prod_id", "date", "tokens")


def lemmatize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    text = review_bodies(spark, data_dir)
    lexicon = load_table(spark, data_dir, "word_lexicon")
    return add_lemmas(review_tokens(text), lexicon).select(
        "user_id", "prod_id", "date", "tokens", "word_classes", "lemmas")


def review_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    text = review_bodies(spark, data_dir)
    lexicon = load_table(spark, data_dir, "word_lexicon")
    return add_bigrams(add_lemmas(review_tokens(text), lexicon)).select(
        "user_id", "prod_id", "date", "bigrams")


def rebalance_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance_reviews_df(review_rows(spark, data_dir)).select(*REVIEW_COLUMNS)


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon = load_table(spark, data_dir, "word_lexicon")
    return prepare_reviews_df(review_rows(spark, data_dir), lexicon)


def split_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_reviews_df(review_rows(spark, data_dir)).select(*REVIEW_COLUMNS, "split")


def sample_reviews(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                   seed: int = 42) -> DataFrame:
    meta = load_table(spark, data_dir, "review_meta")
    return bernoulli_sample(meta, fraction, seed, REVIEW_KEY, ["rating", "label"]).select(
        "user_id", "prod_id", "rating", "label", "date")


def review_sentiment_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment of labelled review bodies by class: for fake (0) and genuine
    (1) reviews, how many get each score 0..4 and their share of the class's scored
    reviews.  Reviews without sentences have no score and are left out."""
    lexicon = polarity_map(load_table(spark, data_dir, "polarity_lexicon"))
    scored = (review_rows(spark, data_dir)
              .select("label", post_score("review", lexicon).alias("score"))
              .where(F.col("score").isNotNull()))
    counts = scored.groupBy("label", "score").agg(F.count(F.lit(1)).alias("n"))
    per_label = F.sum("n").over(Window.partitionBy("label"))
    return counts.withColumn("share", F.col("n") / per_label)


# Reviewer activity bands: (name, fewest labelled reviews, most labelled reviews).
ACTIVITY_BANDS = [("1", 1, 1), ("2-3", 2, 3), ("4-10", 4, 10), ("11+", 11, None)]


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Fake share of labelled reviews by how many reviews their reviewer wrote.

    Reviews are counted per reviewer first (map-side combined, so a prolific
    reviewer is one row per task), then reviewers are grouped into activity bands.
    """
    per_user = reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("bigint").alias("fake"))
    band = None
    for name, low, high in ACTIVITY_BANDS:
        cond = F.col("reviews") >= low if high is None else F.col("reviews").between(low, high)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return (per_user.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("reviewers"), F.sum("reviews").alias("reviews"),
                 F.sum("fake").alias("fake"))
            .withColumn("fake_share", F.col("fake") / F.col("reviews")))


def review_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers, reviews and fake share per reviewer-activity band."""
    return reviewer_activity(review_rows(spark, data_dir))


def _rated(meta: DataFrame) -> DataFrame:
    return meta.where(F.col("rating").isNotNull() & F.col("label").isin(-1, 1))


def rating_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the star rating separates genuine from fake reviews."""
    meta = _rated(load_table(spark, data_dir, "review_meta"))
    return score_curve_areas(meta, "rating", F.col("label") == 1)


def rating_threshold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule 'four or five stars means genuine' scored as hard predictions."""
    meta = _rated(load_table(spark, data_dir, "review_meta"))
    counts = confusion_counts(meta, (F.col("label") == 1).cast("int"),
                              (F.col("rating") >= 4).cast("int"))
    return hard_prediction_metrics(counts)


_LABELLED_SQL = """
SELECT m.user_id, m.prod_id, m.date, m.rating,
       CASE WHEN m.label = -1 THEN 0 ELSE 1 END::INTEGER AS label, t.review
FROM review_meta m JOIN review_text t
  ON m.user_id = t.user_id AND m.prod_id = t.prod_id AND m.date = t.date
WHERE m.label IN (-1, 1) AND t.review IS NOT NULL
"""

# Reference SQL: labelled reviews per class with their share of the total.
REVIEW_CLASS_BALANCE_SQL = (
    "WITH l AS (" + _LABELLED_SQL + ") SELECT label, count(*) AS n, "
    "(SELECT count(*) FROM l) AS total, count(*)::DOUBLE / (SELECT count(*) FROM l) AS share "
    "FROM l GROUP BY label")

# Reference SQL: the labelled review table.
INGEST_REVIEWS_SQL = _LABELLED_SQL

# Reference SQL: cleaned review tokens (punctuation removed, lower-cased, split at
# the six ASCII white-space characters, stop words and blanks dropped).
CLEAN_REVIEW_TOKENS_SQL = (f"SELECT user_id, prod_id, date, {clean_tokens_sql('review')} AS tokens "
                           "FROM review_text WHERE review IS NOT NULL")

_LEMMA_CTES = f"""
f AS (SELECT token, min(tag) AS tag, arg_min(lemma, tag) AS lemma FROM word_lexicon GROUP BY token),
m AS (SELECT map(list(token), list(tag)) AS tags, map(list(token), list(lemma)) AS lemmas FROM f),
t AS (SELECT user_id, prod_id, date, {clean_tokens_sql('review')} AS tokens FROM review_text
      WHERE review IS NOT NULL),
l AS (SELECT user_id, prod_id, date, tokens,
        list_transform(tokens, lambda x: CASE left(coalesce(m.tags[x], ''), 1) WHEN 'J' THEN 'adjective'
          WHEN 'N' THEN 'noun' WHEN 'V' THEN 'verb' WHEN 'R' THEN 'adverb' ELSE 'noun' END) AS word_classes,
        list_transform(tokens, lambda x: coalesce(m.lemmas[x], x)) AS lemmas
      FROM t, m)
"""

# Reference SQL: tokens tagged and lemmatized from each token's smallest-tag lexicon row.
LEMMATIZE_REVIEWS_SQL = "WITH " + _LEMMA_CTES + " SELECT * FROM l"

# Reference SQL: adjacent lemma pairs of every review body.
REVIEW_BIGRAMS_SQL = ("WITH " + _LEMMA_CTES + " SELECT user_id, prod_id, date, "
                      "CASE WHEN len(lemmas) < 2 THEN []::VARCHAR[] ELSE list_transform(range(len(lemmas) - 1), "
                      "lambda i: lemmas[i + 1] || ' ' || lemmas[i + 2]) END AS bigrams FROM l")

# Reference SQL: area under ROC and PR curves of the star rating as a score.
RATING_SCORE_AUC_SQL = """
WITH r AS (SELECT rating::DOUBLE AS s, label = 1 AS y FROM review_meta
           WHERE rating IS NOT NULL AND label IN (-1, 1)),
per AS (SELECT s, sum(CASE WHEN y THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y THEN 0 ELSE 1 END) AS neg
        FROM r GROUP BY s),
cum AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp FROM per),
pts AS (SELECT pos, neg, tp, fp, tp - pos AS tpp, fp - neg AS fpp,
               tp::DOUBLE / (tp + fp) AS prec FROM cum),
agg AS (SELECT sum(neg * (tpp + tp) / 2.0) AS roc,
               sum(pos * (prec + CASE WHEN tpp + fpp > 0 THEN tpp::DOUBLE / (tpp + fpp) ELSE prec END) / 2.0) AS pr,
               sum(pos) AS P, sum(neg) AS N FROM pts)
SELECT CASE WHEN P > 0 AND N > 0 THEN roc / (P * N) END AS roc_auc,
       CASE WHEN P > 0 AND N > 0 THEN pr / P END AS pr_auc,
       coalesce(P, 0)::BIGINT AS n_pos, coalesce(N, 0)::BIGINT AS n_neg FROM agg
"""

# Reference SQL: confusion counts and hard-prediction areas of 'rating >= 4 is genuine'.
RATING_THRESHOLD_AUC_SQL = """
WITH r AS (SELECT (label = 1)::INTEGER AS t, (rating >= 4)::INTEGER AS p FROM review_meta
           WHERE rating IS NOT NULL AND label IN (-1, 1)),
c AS (SELECT coalesce(sum(CASE WHEN t = 1 AND p = 1 THEN 1 ELSE 0 END), 0)::BIGINT AS tp,
             coalesce(sum(CASE WHEN t = 0 AND p = 1 THEN 1 ELSE 0 END), 0)::BIGINT AS fp,
             coalesce(sum(CASE WHEN t = 0 AND p = 0 THEN 1 ELSE 0 END), 0)::BIGINT AS tn,
             coalesce(sum(CASE WHEN t = 1 AND p = 0 THEN 1 ELSE 0 END), 0)::BIGINT AS fn FROM r),
d AS (SELECT *, tp + fp + tn + fn AS n, (tp + fn) > 0 AND (tn + fp) > 0 AS both_classes FROM c)
SELECT tp, fp, tn, fn,
  CASE WHEN both_classes THEN (tp + tn)::DOUBLE / n END AS accuracy,
  CASE WHEN both_classes THEN (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) / 2 END AS hard_roc_auc,
  CASE WHEN both_classes THEN
    CASE WHEN tp + fp = 0 THEN (tp + fn)::DOUBLE / n
    ELSE (tp::DOUBLE / (tp + fn)) * (tp::DOUBLE / (tp + fp))
         + (1 - tp::DOUBLE / (tp + fn)) * (tp::DOUBLE / (tp + fp) + (tp + fn)::DOUBLE / n) / 2 END
  END AS hard_pr_auc
FROM d
"""

# Reference SQL: lexicon score counts and shares of labelled reviews per class.
REVIEW_SENTIMENT_BY_LABEL_SQL = (
    "WITH l AS (" + _LABELLED_SQL + "), pol AS (SELECT map(list(word), list(polarity)) AS m FROM polarity_lexicon), "
    f"s AS (SELECT label, list_max({sentence_scores_sql('review', 'pol.m')}) AS score FROM l, pol), "
    "c AS (SELECT label, score, count(*) AS n FROM s WHERE score IS NOT NULL GROUP BY label, score) "
    "SELECT label, score, n, n::DOUBLE / sum(n) OVER (PARTITION BY label) AS share FROM c")

# Reference SQL: labelled reviews and fake share by reviewer-activity band.
REVIEW_USER_ACTIVITY_SQL = (
    "WITH l AS (" + _LABELLED_SQL + "), u AS (SELECT user_id, count(*) AS reviews, "
    "sum(CASE WHEN label = 0 THEN 1 ELSE 0 END)::BIGINT AS fake FROM l GROUP BY user_id) "
    "SELECT CASE WHEN reviews = 1 THEN '1' WHEN reviews <= 3 THEN '2-3' WHEN reviews <= 10 THEN '4-10' "
    "ELSE '11+' END AS band, count(*) AS reviewers, sum(reviews)::BIGINT AS reviews, sum(fake)::BIGINT AS fake, "
    "sum(fake)::DOUBLE / sum(reviews) AS fake_share FROM u GROUP BY band")
