SELECT client_id, monthly_mean, monthly_std, spending_cv FROM raw_features
