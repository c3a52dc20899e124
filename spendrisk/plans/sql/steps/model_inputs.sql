-- The sixteen inputs of each model for each client, unscaled and scaled.
SELECT model_name, cohort, client_id, feature_position, feature,
    if(feature = 'geo_cluster', geo_cluster, value) AS feature_value,
    coalesce((feature_value - mean) / scale, 0) AS scaled
FROM (
    SELECT * FROM feature_values
    UNION ALL SELECT cohort, client_id, 'geo_cluster', NULL FROM cohort_features
)
JOIN (SELECT model_name, unnest(scaler, recursive := true) FROM models) USING (feature)
LEFT JOIN nearest_centroids USING (model_name, client_id)
