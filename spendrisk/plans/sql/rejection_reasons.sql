SELECT client_id, (row_number() OVER riskiest)::INTEGER AS position,
    feature, feature_value, shap_value, p50 AS cohort_median
FROM risk_scores JOIN shapley_values USING (client_id) LEFT JOIN feature_quantiles USING (feature)
WHERE final_score >= 70 AND round(shap_value, 9) < 0
WINDOW riskiest AS (PARTITION BY client_id ORDER BY round(shap_value, 9), feature_position)
QUALIFY position <= 3
