SELECT final_score // 10 * 10 AS score_from, count(*) AS n_clients, count(high_risk) AS n_labelled,
    count(*) FILTER (high_risk) / nullif(n_labelled, 0) AS high_risk_share
FROM risk_scores LEFT JOIN verdicts USING (client_id)
GROUP BY score_from
