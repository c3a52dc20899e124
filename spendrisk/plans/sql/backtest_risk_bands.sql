-- use quarterly_cutoffs for cutoffs
WITH outcomes AS (
    SELECT cohort::DATE AS as_of, risk_band, distress_txn_count = 0 AS clean,
        EXISTS (
            FROM clean_transactions AS later
            WHERE later.client_id = assessments.client_id
                AND mcc IN (5933, 6010, 6011, 6051, 7321)
                AND date_trunc('quarter', transaction_time) = cohort::DATE
        ) AS distressed
    FROM assessments
    WHERE cohort::DATE < (SELECT max(as_of) FROM cutoffs)
)
SELECT as_of, risk_band, count(*) AS n_clients, count(*) FILTER (distressed) AS n_distressed,
    n_distressed / n_clients AS distress_rate,
    distress_rate / nullif(sum(n_distressed) OVER snapshot / sum(n_clients) OVER snapshot, 0)
        AS lift,
    count(*) FILTER (clean) AS n_clean,
    count(*) FILTER (clean AND distressed) AS n_newly_distressed,
    n_newly_distressed / nullif(n_clean, 0) AS onset_rate
FROM outcomes
GROUP BY as_of, risk_band
WINDOW snapshot AS (PARTITION BY as_of)
