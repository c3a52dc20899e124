-- use quarterly_cutoffs for cutoffs
WITH quarters AS (
    SELECT cohort::DATE AS as_of, count(*) AS n_clients, avg(raw_score) AS mean_raw_score,
        avg(if(raw_score < 0, 1, 0)) AS anomaly_share,
        lag(cohort) OVER (ORDER BY cohort::DATE) AS previous,
        lag(count(*)) OVER (ORDER BY cohort::DATE) AS n_previous
    FROM anomaly_scores
    GROUP BY cohort
), gaps AS (
    SELECT as_of,
        abs(sum(if(cohort = previous, 0, 1)) OVER up_to / n_clients
            - sum(if(cohort = previous, 1, 0)) OVER up_to / n_previous) AS gap
    FROM quarters JOIN anomaly_scores ON cohort IN (as_of::VARCHAR, previous)
    WINDOW up_to AS (PARTITION BY as_of ORDER BY round(raw_score, 9))
)
SELECT as_of, n_clients, mean_raw_score, anomaly_share, max(gap) AS ks_distance
FROM quarters JOIN gaps USING (as_of)
GROUP BY ALL
