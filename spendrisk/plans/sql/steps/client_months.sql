-- Exact net spend per client and month, with or without a profile.
SELECT client_id, date_trunc('month', transaction_time)::DATE AS month, sum(amount) AS spend,
    count(*) AS n_transactions, max(loaded_at) AS last_loaded_at
FROM clean_transactions
WHERE client_id IS NOT NULL AND transaction_time IS NOT NULL
GROUP BY ALL
