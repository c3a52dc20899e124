SELECT *
FROM txn_aggregates
JOIN category_signals USING (client_id)
JOIN (
    SELECT client_id,
        min(transaction_time) AS first_txn_time, max(transaction_time) AS last_txn_time
    FROM clean_transactions
    GROUP BY client_id
) USING (client_id)
