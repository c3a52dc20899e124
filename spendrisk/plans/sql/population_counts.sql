WITH members AS (
    SELECT coalesce(users.id, client_id) AS client_id, rows.id, amount,
        CASE
            WHEN rows.id IS NULL THEN 'inactive'
            WHEN users.id IS NOT NULL THEN 'active'
            WHEN client_id IS NULL THEN 'no_client'
            ELSE 'unknown_client'
        END AS population
    FROM user_profiles AS users FULL JOIN clean_transactions AS rows ON users.id = client_id
)
SELECT population, count(DISTINCT client_id) AS n_clients, count(id) AS n_transactions,
    coalesce(sum(amount), 0)::DOUBLE AS net_amount
FROM (SELECT unnest(['active', 'inactive', 'unknown_client', 'no_client']) AS population)
LEFT JOIN members USING (population)
GROUP BY ALL
