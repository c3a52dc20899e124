SELECT geo_cluster, count(*) AS n_clients,
    count(*) FILTER (risk_band = 'LOW') AS n_low,
    count(*) FILTER (risk_band = 'MEDIUM') AS n_medium,
    count(*) FILTER (risk_band = 'HIGH') AS n_high,
    avg(final_score) AS mean_score, avg(if(final_score >= 70, 1, 0)) AS reject_rate,
    median(yearly_income) AS median_income, sum(total_debt) AS total_debt
FROM assessments JOIN prepare_users USING (client_id) JOIN assign_geo_cluster USING (client_id)
GROUP BY geo_cluster
