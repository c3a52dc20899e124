SELECT client_id, geo_cluster, distance
FROM clean_profiles LEFT JOIN nearest_centroids USING (client_id)
