-- Each located user's nearest centroid in each model.
SELECT model_name, client_id, centre.cluster_id AS geo_cluster,
    sqrt((latitude - centre.latitude) ** 2 + (longitude - centre.longitude) ** 2) AS distance
FROM clean_profiles
JOIN (SELECT model_name, unnest(centroids) AS centre FROM models)
    ON latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name, client_id ORDER BY distance, geo_cluster) = 1
