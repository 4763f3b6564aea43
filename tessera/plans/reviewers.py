"""What reviewers and their ratings do: signs of spam that a single text doesn't show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import clean_tokens
from tessera.operators.hubs import find_hubs, hub_join
from tessera.operators.relational import running_totals
from tessera.sources.tables import load_table


def text_similarity(reviews: DataFrame) -> DataFrame:
    """(user_id, text_similarity): mean cosine similarity over all pairs of a user's texts.

    Texts are vectors of token counts; those without tokens are left out, and users with fewer than two have
    no row.  The squared length of the sum of n unit vectors is n plus twice the sum of
    all pairs' similarities, so no pair is ever formed.  Where ``reviews`` are partitioned by reviewer,
    product and date, tokens are counted and weighted where they are.
    """
    text = ["user_id", "prod_id", "date", "text_key"]
    counts = (reviews.withColumn("text_key", F.md5("review"))
              .select(*text, F.explode(clean_tokens("review")).alias("token"))
              .groupBy(*text, "token").agg(F.count("*").alias("n")))
    length = F.sqrt(F.sum(F.col("n") * F.col("n")).over(Window.partitionBy(*text)))
    first = F.row_number().over(Window.partitionBy(*text).orderBy("token")) == 1
    sums = (counts.withColumn("unit", F.col("n") / length).withColumn("first", first.cast("int"))
            .groupBy("user_id", "token").agg(F.sum("unit").alias("unit"), F.sum("first").alias("texts")))
    return (sums.groupBy("user_id").agg(F.sum(F.col("unit") * F.col("unit")).alias("square"), F.sum("texts").alias("n")).where("n > 1")
            .select("user_id", ((F.col("square") - F.col("n")) / (F.col("n") * (F.col("n") - 1))).alias("text_similarity")))


def profile_reviewers(meta: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per reviewer: reviews, busiest day, shares of high and low ratings, how far its
    ratings are from each product's mean, and how alike its texts are.

    Rows that repeat exactly count once.  Measures of ratings are null without a rating.
    """
    meta = meta.select("user_id", "prod_id", "rating", "label", "date").distinct()
    per_day = meta.groupBy("user_id", "date").agg(F.count("*").alias("n"))
    days = per_day.groupBy("user_id").agg(F.sum("n").alias("reviews"), F.coalesce(F.max(F.when(F.col("date").isNotNull(), F.col("n"))), F.lit(0)).alias("busiest_day"))
    rated = meta.where("rating IS NOT NULL")
    means = rated.groupBy("prod_id").agg(F.avg("rating").alias("mean"), F.count("*").alias("n"))
    compared = hub_join(rated, means, "prod_id", "user_id", find_hubs(means, "prod_id", "n"))

    def share(condition: Column) -> Column:
        return F.avg(condition.cast("double"))

    ratings = compared.groupBy("user_id").agg(
        share(F.col("rating") >= 4).alias("positive_share"), share(F.col("rating") <= 2).alias("negative_share"),
        F.avg(F.abs(F.col("rating") - F.col("mean"))).alias("rating_deviation"))
    texts = texts.select("user_id", "prod_id", "date", "review").repartition("user_id", "prod_id", "date").distinct()
    alike = text_similarity(texts)
    return (days.join(ratings, "user_id", "left").join(alike, "user_id", "left")
            .select("user_id", "reviews", "busiest_day", "positive_share", "negative_share", "rating_deviation", "text_similarity"))


def _places(products: DataFrame, mean: str, place: str) -> DataFrame:
    """(mean, place): one more than the number of products with a higher mean, for each mean."""
    held = products.where(F.col(mean).isNotNull()).groupBy(mean).agg(F.count("*").alias("n"))
    return running_totals(held, [F.desc(mean)], ["n"]).select(mean, (F.col("cum_n") - F.col("n") + 1).alias(place))


def distort_ratings(meta: DataFrame) -> DataFrame:
    """Each product's mean rating and place with and without its fake reviews (label -1).

    Equal means share a place; a product without a genuine review has no place among those.
    """
    rows = meta.where(F.col("rating").isNotNull() & F.col("label").isin(-1, 1))
    products = rows.groupBy("prod_id").agg(
        F.count("*").alias("reviews"), F.count_if(F.col("label") == -1).alias("fakes"), F.avg("rating").alias("rating_all"),
        F.avg(F.when(F.col("label") == 1, F.col("rating"))).alias("rating_genuine"))
    return (products.join(_places(products, "rating_all", "place_all"), "rating_all", "left")
            .join(_places(products, "rating_genuine", "place_genuine"), "rating_genuine", "left")
            .select("prod_id", "reviews", "fakes", "rating_all", "rating_genuine",
                    (F.col("rating_all") - F.col("rating_genuine")).alias("shift"), "place_all", "place_genuine"))


# ---- queries over a folder of tables -------------------------------------------------

def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_reviewers(load_table(spark, data_dir, "review_meta"), load_table(spark, data_dir, "review_text"))


def rating_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    return distort_ratings(load_table(spark, data_dir, "review_meta"))


RATING_DISTORTION_SQL = """
WITH p AS (
  SELECT prod_id, count(*) AS reviews, count(*) FILTER (label = -1) AS fakes, avg(rating) AS rating_all,
         avg(rating) FILTER (label = 1) AS rating_genuine
  FROM review_meta WHERE rating IS NOT NULL AND label IN (-1, 1) GROUP BY prod_id)
SELECT prod_id, reviews, fakes, rating_all, rating_genuine, rating_all - rating_genuine AS shift,
       rank() OVER (ORDER BY rating_all DESC) AS place_all,
       CASE WHEN rating_genuine IS NOT NULL THEN rank() OVER (ORDER BY rating_genuine DESC NULLS LAST) END AS place_genuine
FROM p
"""
