"""Evaluate the rule-based matcher against manually labeled pairs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, greatest, lit

from sitelink.functions.similarity import trigram_similarity, min_similarity_score
from sitelink.operators.relational import repartition_if_small
from sitelink.sources.tables import create_local_df

SCORING_RULES = ("weaker", "stronger")


def score_pairs(pairs_df: DataFrame) -> DataFrame:
    """Add unrounded name and address similarity scores, and their minimum and maximum, to record-site pairs."""
    score_columns = {
        f"{field}_score": trigram_similarity(f"record_{field}", f"site_{field}")
        for field in ("name", "address")
    }
    return (
        repartition_if_small(pairs_df)
        .withColumns(score_columns)
        .withColumns(
            {
                "weaker_score": min_similarity_score(*score_columns),
                "stronger_score": greatest(*score_columns),
            }
        )
    )


def evaluate_thresholds(
    reviews_df: DataFrame, threshold_percents: Sequence[int] = range(10, 100, 10)
) -> DataFrame:
    """Compute precision and recall at each threshold for the minimum (weaker) and maximum (stronger) score."""
    group_keys = ["rule_name", "threshold_percent"]
    stack_args = ", ".join(f"'{rule}', {rule}_score" for rule in SCORING_RULES)
    confusion_counts_df = (
        score_pairs(reviews_df.filter("is_match IS NOT NULL"))
        .selectExpr(
            "is_match",
            f"stack({len(SCORING_RULES)}, {stack_args}) AS (rule_name, score)",
        )
        .withColumn("threshold_percent", explode(lit(list(threshold_percents))))
        .selectExpr(
            "*", "coalesce(score >= threshold_percent / 100, false) AS accepted"
        )
        .groupBy(*group_keys)
        .agg(
            expr("count_if(accepted AND is_match) AS true_positives"),
            expr("count_if(accepted AND NOT is_match) AS false_positives"),
            expr("count_if(NOT accepted AND is_match) AS false_negatives"),
            expr("count_if(NOT accepted AND NOT is_match) AS true_negatives"),
        )
    )
    param_grid_df = create_local_df(
        reviews_df.sparkSession,
        product(SCORING_RULES, threshold_percents),
        "rule_name string, threshold_percent int",
    )
    return (
        param_grid_df.join(confusion_counts_df, group_keys, "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS match_precision",
            "try_divide(true_positives, true_positives + false_negatives) AS match_recall",
        )
    )
