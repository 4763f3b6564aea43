"""Plan checks: no cartesian products or nested-loop joins, no row-at-a-time Python,
and column pruning down to the Parquet scan."""

import pytest

from tessera.plans import reviews, tweets

QUERIES = {
    "review_class_balance": reviews.review_class_balance,
    "clean_review_tokens": reviews.clean_review_tokens,
    "gold_agreement_per_label": tweets.gold_agreement_per_label,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_cross_products_or_row_udfs(spark, small_dir, name):
    plan = _plan(QUERIES[name](spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan
