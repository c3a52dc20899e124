SELECT feature_position, feature, count(feature_value) AS n_values,
    coalesce(avg(feature_value), 0) AS mean,
    if(min(feature_value) < max(feature_value), stddev_pop(feature_value), 1) AS scale
FROM (SELECT unnest(scaler, recursive := true) FROM models)
LEFT JOIN model_inputs USING (feature_position, feature)
GROUP BY feature_position, feature
