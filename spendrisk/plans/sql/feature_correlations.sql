WITH places AS (
    FROM unnest([
        'txn_sum', 'txn_mean', 'txn_count', 'txn_max', 'spending_cv', 'txn_regularity_days',
        'days_since_last_txn', 'dti_ratio', 'estimated_savings_rate', 'distress_txn_count',
        'gambling_spend_ratio', 'is_debt_free', 'high_savings_behavior',
        'financial_discipline_score', 'age_cushion_interaction'
    ]) WITH ORDINALITY AS listed (feature, place)
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY feature ORDER BY round(value, 9))
            + (count(*) OVER (PARTITION BY feature, round(value, 9)) - 1) / 2 AS mean_rank,
        count(DISTINCT round(value, 9)) OVER (PARTITION BY feature) > 1 AS varies
    FROM places LEFT JOIN feature_values USING (feature)
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    corr(a.value, b.value) FILTER (a.varies AND b.varies) AS pearson,
    corr(a.mean_rank, b.mean_rank) FILTER (a.varies AND b.varies) AS spearman
FROM ranked AS a
JOIN ranked AS b ON a.client_id IS NOT DISTINCT FROM b.client_id AND a.place < b.place
GROUP BY ALL
