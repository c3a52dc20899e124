SELECT asked.*, final_score,
    CASE WHEN final_score >= threshold THEN 'REJECT' WHEN final_score < threshold THEN 'ACCEPT' END
        AS decision,
    feature AS top_feature
FROM request_statuses AS asked
LEFT JOIN (
    SELECT * FROM risk_scores JOIN top_risk_drivers USING (client_id) WHERE position = 1
) AS known
    ON known.client_id = asked.client_id AND status = 'ok'
