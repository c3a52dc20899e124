SELECT client_id,
    count(*) FILTER (mcc IN (5933, 6010, 6011, 6051, 7321)) AS distress_txn_count,
    coalesce(sum(amount) FILTER (mcc IN (7801, 7995)), 0)::DOUBLE
        / if(sum(amount) = 0, 1e-6, sum(amount)) AS gambling_spend_ratio,
    (sum(amount) FILTER (mcc IN (4722, 5812, 5813, 5814, 7011, 7832, 7996)))::DOUBLE
        / if(sum(amount) = 0, 1e-6, sum(amount)) AS wants_spend_ratio
FROM clean_transactions
WHERE client_id IS NOT NULL
GROUP BY client_id
