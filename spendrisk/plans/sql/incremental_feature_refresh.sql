SELECT *
FROM behavioral_features
JOIN (SELECT client_id, max(loaded_at) AS last_loaded_at FROM card_transactions GROUP BY ALL)
    USING (client_id)
