SELECT request_id, asked.client_id, requested_at,
    count(id) AS txn_count,
    coalesce(sum(amount), 0)::DOUBLE AS txn_sum,
    count(id) FILTER (mcc IN (5933, 6010, 6011, 6051, 7321)) AS distress_txn_count,
    date_sub('day', max(transaction_time), requested_at) AS days_since_last_txn
FROM (SELECT DISTINCT * FROM score_requests) AS asked
LEFT JOIN clean_transactions AS known
    ON known.client_id = asked.client_id
    AND transaction_time <= requested_at AND loaded_at <= requested_at
GROUP BY request_id, asked.client_id, requested_at
