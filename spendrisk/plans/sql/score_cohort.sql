SELECT client_id, path_length, anomaly_score, raw_score, raw_score < 0 AS is_anomaly
FROM anomaly_scores
