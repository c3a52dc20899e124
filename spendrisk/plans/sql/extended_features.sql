SELECT client_id,
    if(distress_txn_count > 0 OR gambling_spend_ratio > 0, 1, 0) AS high_risk_behavior_flag,
    estimated_savings_rate * financial_discipline_score AS savings_x_discipline
FROM cohort_features
