-- use baseline_and_present_cutoffs for cutoffs
SELECT coalesce(earlier.risk_band, 'NEW') AS from_band, later.risk_band AS to_band,
    count(*) AS n_clients, count(*) / sum(count(*)) OVER (PARTITION BY from_band) AS share,
    avg(later.final_score - earlier.final_score) AS mean_score_change
FROM (SELECT * FROM assessments WHERE cohort = 'all') AS later
LEFT JOIN (SELECT * FROM assessments WHERE cohort = 'baseline') AS earlier USING (client_id)
GROUP BY from_band, to_band
