SELECT (row_number() OVER strongest)::INTEGER AS position, feature,
    avg(abs(shap_value)) AS mean_abs_shap
FROM shapley_values
GROUP BY feature, feature_position
WINDOW strongest AS (ORDER BY round(avg(abs(shap_value)), 9) DESC, feature_position)
QUALIFY position <= 12
