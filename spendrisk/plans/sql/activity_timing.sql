SELECT client_id, txn_regularity_days, days_since_last_txn, activity_years FROM raw_features
