-- Each distinct request with its threshold and whether it can be answered.
SELECT DISTINCT request_id, client_id, coalesce(asked.threshold, 70) AS threshold,
    CASE
        WHEN asked.threshold NOT BETWEEN 0 AND 100 THEN 'bad_threshold'
        WHEN client_id IS NULL OR client_id NOT IN (SELECT id FROM user_profiles)
            THEN 'unknown_client'
        WHEN client_id IN (SELECT client_id FROM card_transactions) THEN 'ok'
        ELSE 'no_transactions'
    END AS status
FROM score_requests AS asked
