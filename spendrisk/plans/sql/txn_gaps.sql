SELECT id, client_id, transaction_time,
    date_sub('day', lag(transaction_time) OVER own, transaction_time) AS gap_days
FROM clean_transactions
WHERE client_id IS NOT NULL AND transaction_time IS NOT NULL
WINDOW own AS (PARTITION BY client_id ORDER BY transaction_time, id)
