SELECT client_id,
    max(scaled) FILTER (feature_position = 0) AS txn_sum,
    max(scaled) FILTER (feature_position = 1) AS txn_mean,
    max(scaled) FILTER (feature_position = 2) AS txn_count,
    max(scaled) FILTER (feature_position = 3) AS txn_max,
    max(scaled) FILTER (feature_position = 4) AS spending_cv,
    max(scaled) FILTER (feature_position = 5) AS txn_regularity_days,
    max(scaled) FILTER (feature_position = 6) AS days_since_last_txn,
    max(scaled) FILTER (feature_position = 7) AS dti_ratio,
    max(scaled) FILTER (feature_position = 8) AS estimated_savings_rate,
    max(scaled) FILTER (feature_position = 9) AS distress_txn_count,
    max(scaled) FILTER (feature_position = 10) AS gambling_spend_ratio,
    max(scaled) FILTER (feature_position = 11) AS is_debt_free,
    max(scaled) FILTER (feature_position = 12) AS high_savings_behavior,
    max(scaled) FILTER (feature_position = 13) AS financial_discipline_score,
    max(scaled) FILTER (feature_position = 14) AS age_cushion_interaction,
    max(scaled) FILTER (feature_position = 15) AS geo_cluster
FROM model_inputs
GROUP BY client_id
