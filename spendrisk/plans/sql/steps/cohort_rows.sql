-- The transactions that each cohort sees.
SELECT cohort, client_id, transaction_time, amount, mcc,
    date_trunc('month', transaction_time) AS month
FROM clean_transactions JOIN cutoffs ON as_of IS NULL OR transaction_time < as_of
WHERE client_id IN (SELECT id FROM user_profiles)
