-- The final behavioural features: filled, then logged, then clipped.
WITH filled AS (
    SELECT cohort, client_id, coalesce(COLUMNS(* EXCLUDE (cohort, client_id)), 0)
    FROM (
        SELECT cohort, client_id, txn_sum, txn_mean, txn_count, txn_max, spending_cv,
            txn_regularity_days, days_since_last_txn, dti_ratio, estimated_savings_rate,
            distress_txn_count, gambling_spend_ratio, is_debt_free, high_savings_behavior,
            financial_discipline_score, age_cushion_interaction
        FROM raw_features
    )
)
SELECT * REPLACE (
    CASE WHEN txn_sum > -1 THEN ln(1 + txn_sum) ELSE 0 END AS txn_sum,
    CASE WHEN txn_mean > -1 THEN ln(1 + txn_mean) ELSE 0 END AS txn_mean,
    CASE WHEN txn_max > -1 THEN ln(1 + txn_max) ELSE 0 END AS txn_max,
    CASE WHEN spending_cv > -1 THEN ln(1 + spending_cv) ELSE 0 END AS spending_cv,
    CASE WHEN dti_ratio > -1 THEN ln(1 + dti_ratio) ELSE 0 END AS dti_ratio,
    least(
        greatest(txn_regularity_days, quantile_cont(txn_regularity_days, 0.01) OVER own),
        quantile_cont(txn_regularity_days, 0.99) OVER own
    ) AS txn_regularity_days,
    least(
        greatest(
            financial_discipline_score, quantile_cont(financial_discipline_score, 0.01) OVER own
        ),
        quantile_cont(financial_discipline_score, 0.99) OVER own
    ) AS financial_discipline_score,
    least(
        greatest(age_cushion_interaction, quantile_cont(age_cushion_interaction, 0.01) OVER own),
        quantile_cont(age_cushion_interaction, 0.99) OVER own
    ) AS age_cushion_interaction
)
FROM filled
WINDOW own AS (PARTITION BY cohort)
