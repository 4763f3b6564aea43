"""Samples depend on rows alone, and preparing reviews starts no job before it is asked for rows."""
from tessera.plans import reviews


def test_review_tokens_are_planned_without_a_job(spark, small_dir):
    spark.sparkContext.setJobGroup("planning", "prepare reviews")
    try:
        reviews.review_tokens(reviews.review_rows(spark, small_dir))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
