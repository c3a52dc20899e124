SELECT * EXCLUDE (feature_position) FROM shapley_values
