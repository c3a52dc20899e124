SELECT client_id, sum(amount)::DOUBLE AS txn_sum, txn_sum / count(*) AS txn_mean,
    count(*) AS txn_count, max(amount)::DOUBLE AS txn_max
FROM clean_transactions
WHERE client_id IS NOT NULL
GROUP BY client_id
