WITH explained AS (
    SELECT client_id, base_value, list(shap_value ORDER BY feature_position) AS shap_values
    FROM shapley_values
    GROUP BY ALL
)
SELECT client_id, raw_score, base_score, discount, adjusted_score,
    risk_profiles.* EXCLUDE (client_id), base_value, shap_values
FROM assessments JOIN risk_profiles USING (client_id) JOIN explained USING (client_id)
