-- One snapshot after each quarter in which a user with a profile was active.
SELECT DISTINCT (date_trunc('quarter', transaction_time) + INTERVAL 3 MONTH)::DATE AS as_of,
    as_of::VARCHAR AS cohort
FROM clean_transactions
WHERE transaction_time IS NOT NULL AND client_id IN (SELECT id FROM user_profiles)
