SELECT client_id,
    round_even(round(least(greatest(base_score, 5), 95), 9), 0)::INTEGER AS undiscounted_score,
    final_score, reasons, feature AS most_unusual_feature
FROM assessments JOIN shapley_values USING (client_id)
WHERE undiscounted_score >= 70 AND final_score < 70
WINDOW riskiest AS (PARTITION BY client_id ORDER BY round(shap_value, 9), feature_position)
QUALIFY row_number() OVER riskiest = 1
