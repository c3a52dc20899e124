SELECT
    CASE
        WHEN current_age < 30 THEN 'under 30'
        WHEN current_age BETWEEN 30 AND 60 THEN '30 to 60'
        WHEN current_age > 60 THEN 'over 60'
    END AS age_group,
    count(*) AS n_clients,
    avg(final_score) AS mean_score,
    count(*) FILTER (final_score < 70) / n_clients AS approval_rate,
    CASE WHEN age_group IS NOT NULL
        THEN approval_rate / nullif(max(approval_rate) FILTER (age_group IS NOT NULL) OVER (), 0)
    END AS impact_ratio
FROM risk_scores JOIN prepare_users USING (client_id)
GROUP BY age_group
