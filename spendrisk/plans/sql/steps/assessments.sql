-- Each client's rank, discounts, final score, decision and band, by model and cohort.
WITH ranked AS (
    SELECT *,
        100 - 100 * (
            rank() OVER (own ORDER BY round(raw_score, 9))
            + (count(*) OVER (PARTITION BY model_name, cohort, round(raw_score, 9)) - 1) / 2
        ) / count(*) OVER own AS base_score,
        round(financial_discipline_score, 9)
            >= round(quantile_cont(financial_discipline_score, 0.75) OVER own, 9) AS is_disciplined
    FROM anomaly_scores JOIN cohort_features USING (cohort, client_id)
    WINDOW own AS (PARTITION BY model_name, cohort)
)
SELECT *,
    0.40e0 * is_debt_free + 0.25e0 * high_savings_behavior + if(is_disciplined, 0.15e0, 0)
        AS discount,
    if(is_debt_free = 1, ['Debt-Free'], [])
        || if(high_savings_behavior = 1, ['High Savings'], [])
        || if(is_disciplined, ['High Discipline'], []) AS reasons,
    base_score * (1 - least(discount, 0.75)) AS adjusted_score,
    round_even(round(least(greatest(adjusted_score, 5), 95), 9), 0)::INTEGER AS final_score,
    if(final_score >= 70, 'REJECT', 'ACCEPT') AS decision,
    CASE WHEN final_score < 40 THEN 'LOW' WHEN final_score < 70 THEN 'MEDIUM' ELSE 'HIGH' END
        AS risk_band
FROM ranked
