-- use baseline_and_present_cutoffs for cutoffs
WITH frozen AS (
    SELECT list(round(raw_score, 9)) AS scores,
        quantile_cont(financial_discipline_score, 0.75) AS cut
    FROM assessments
    WHERE cohort = 'baseline'
), present AS (
    SELECT client_id, raw_score,
        len([s FOR s IN scores IF s < round(raw_score, 9)]) AS n_below,
        len([s FOR s IN scores IF s = round(raw_score, 9)]) AS n_equal,
        100 - 50 * (2 * n_below + n_equal + sign(n_equal)) / len(scores) AS base_score,
        0.40e0 * is_debt_free + 0.25e0 * high_savings_behavior
            + if(round(financial_discipline_score, 9) >= round(cut, 9), 0.15e0, 0) AS discount,
        base_score * (1 - least(discount, 0.75)) AS adjusted,
        round_even(round(least(greatest(adjusted, 5), 95), 9), 0)::INTEGER AS final_score
    FROM anomaly_scores
    JOIN cohort_features USING (cohort, client_id)
    JOIN frozen ON cohort = 'all' AND scores IS NOT NULL
)
SELECT asked.*, raw_score, base_score, final_score,
    CASE WHEN final_score >= threshold THEN 'REJECT' WHEN final_score < threshold THEN 'ACCEPT' END
        AS decision
FROM request_statuses AS asked
LEFT JOIN present ON present.client_id = asked.client_id AND status = 'ok'
