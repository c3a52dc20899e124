SELECT behavioral_features.*, geo_cluster
FROM behavioral_features LEFT JOIN nearest_centroids USING (client_id)
