"""DuckDB SQL equivalents of the labeled-pair queries that have exact results."""

from sitelink.queries.expressions_sql import score, trigram_set, with_ctes

_SCORED_PAIRS = with_ctes(
    f"""
    SELECT review_id, is_match, {score("record_name", "site_name")} AS name_score,
           {score("record_address", "site_address")} AS address_score
    FROM sets
    """,
    sets=f"""
        SELECT review_id, is_match,
               {trigram_set("record_name")} AS record_name, {trigram_set("site_name")} AS site_name,
               {trigram_set("record_address")} AS record_address, {trigram_set("site_address")} AS site_address
        FROM match_reviews
    """,
)

TRIGRAM_SIMILARITY = f"""
    SELECT review_id, name_score, address_score, least(name_score, address_score) AS weaker_score FROM ({_SCORED_PAIRS})
"""

EVALUATE_MATCH_THRESHOLD = with_ctes(
    """
    SELECT rule_name, threshold_percent,
           count(*) FILTER (is_match AND accepted) AS true_positives,
           count(*) FILTER (NOT is_match AND accepted) AS false_positives,
           count(*) FILTER (is_match AND NOT accepted) AS false_negatives,
           count(*) FILTER (NOT is_match AND NOT accepted) AS true_negatives,
           avg(is_match::INT) FILTER (accepted) AS match_precision, avg(accepted::INT) FILTER (is_match) AS match_recall
    FROM decided GROUP BY ALL
    """,
    scored=_SCORED_PAIRS,
    decided="""
        SELECT is_match, rule_name, threshold_percent::INT AS threshold_percent,
               (CASE rule_name WHEN 'weaker' THEN least(name_score, address_score)
                     ELSE greatest(name_score, address_score) END >= threshold_percent / 100) IS TRUE AS accepted
        FROM (FROM unnest(['weaker', 'stronger']) AS rules(rule_name), range(10, 100, 10) AS steps(threshold_percent))
        LEFT JOIN scored ON is_match IS NOT NULL
    """,
)
