SELECT client_id,
    count(DISTINCT txn_id) FILTER (is_fraud IS NOT NULL) AS n_labelled,
    count(DISTINCT txn_id) FILTER (is_fraud) AS n_fraud,
    CASE WHEN n_fraud > 0 THEN 1 WHEN n_labelled > 0 THEN 0 END AS label
FROM card_transactions LEFT JOIN fraud_labels ON txn_id = id
WHERE client_id IN (SELECT id FROM user_profiles)
GROUP BY client_id
