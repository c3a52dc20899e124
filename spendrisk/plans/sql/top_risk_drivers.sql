WITH placed AS (
    SELECT *, least(8, row_number() OVER strongest)::INTEGER AS position
    FROM shapley_values
    WINDOW strongest AS (
        PARTITION BY client_id ORDER BY round(abs(shap_value), 9) DESC, feature_position
    )
)
SELECT client_id, position,
    if(position < 8, min(feature), '9 other features') AS feature,
    if(position < 8, min(feature_value), NULL) AS feature_value,
    sum(shap_value) AS shap_value,
    base_value + sum(sum(placed.shap_value)) OVER (PARTITION BY client_id ORDER BY position)
        AS running_total
FROM placed
GROUP BY client_id, position, base_value
