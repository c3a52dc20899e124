-- Walk every client down every tree and average the leaves' values.
WITH RECURSIVE points AS (
    SELECT model_name, cohort, client_id, list(scaled ORDER BY feature_position) AS point
    FROM model_inputs
    GROUP BY ALL
), walk AS (
    SELECT model_name, cohort, client_id, tree_id, node_id
    FROM points JOIN model_nodes USING (model_name)
    WHERE node_id = 1
    UNION ALL
    SELECT model_name, cohort, client_id, tree_id,
        2 * node_id + if(point[feature_position + 1] <= threshold, 0, 1)
    FROM walk
    JOIN model_nodes USING (model_name, tree_id, node_id)
    JOIN points USING (model_name, cohort, client_id)
    WHERE feature_position IS NOT NULL
), typical AS (
    SELECT model_name,
        CASE WHEN sample_size <= 2 THEN 1
            ELSE 2 * (ln(sample_size - 1) + 0.5772156649015329e0 - (sample_size - 1) / sample_size)
        END AS typical_length
    FROM models
)
SELECT model_name, cohort, client_id,
    avg(leaf_value) AS path_length,
    2 ** (-path_length / typical_length) AS anomaly_score,
    0.5 - anomaly_score AS raw_score
FROM walk JOIN model_nodes USING (model_name, tree_id, node_id) JOIN typical USING (model_name)
WHERE feature_position IS NULL
GROUP BY model_name, cohort, client_id, typical_length
