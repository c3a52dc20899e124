SELECT client_id, dti_ratio, estimated_savings_rate, is_debt_free, high_savings_behavior
FROM raw_features
