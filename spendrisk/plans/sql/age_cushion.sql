SELECT client_id, age_risk_factor, financial_cushion_score, age_cushion_interaction
FROM raw_features
