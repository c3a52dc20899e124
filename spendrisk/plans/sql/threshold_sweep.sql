SELECT threshold::INTEGER AS threshold, count(client_id) AS n_accepted,
    (SELECT count(*) FROM risk_scores) - n_accepted AS n_rejected,
    n_accepted / nullif((SELECT count(*) FROM risk_scores), 0) AS approval_rate,
    coalesce(sum(total_debt), 0) AS accepted_debt
FROM range(101) AS thresholds(threshold)
LEFT JOIN (SELECT * FROM risk_scores JOIN prepare_users USING (client_id))
    ON final_score < threshold
GROUP BY thresholds.threshold
