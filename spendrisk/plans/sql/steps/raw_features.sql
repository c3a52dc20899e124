-- Every feature and its ingredients, before filling, logarithms and clipping.
WITH gaps AS (
    SELECT *,
        date_sub('day', lag(transaction_time) OVER own, transaction_time) AS gap,
        max(transaction_time) OVER (PARTITION BY cohort) AS latest
    FROM cohort_rows
    WINDOW own AS (PARTITION BY cohort, client_id ORDER BY transaction_time)
), totals AS (
    SELECT cohort, client_id,
        sum(amount)::DOUBLE AS txn_sum,
        count(*) AS txn_count,
        txn_sum / txn_count AS txn_mean,
        max(amount)::DOUBLE AS txn_max,
        avg(gap) AS txn_regularity_days,
        date_sub('day', max(transaction_time), max(latest)) AS days_since_last_txn,
        date_sub('day', min(transaction_time), max(transaction_time)) / 365.25e0 AS activity_years,
        count(*) FILTER (mcc IN (5933, 6010, 6011, 6051, 7321)) AS distress_txn_count,
        if(txn_sum = 0, 1e-6, txn_sum) AS divisor,
        coalesce(sum(amount) FILTER (mcc IN (7801, 7995)), 0)::DOUBLE / divisor
            AS gambling_spend_ratio,
        (sum(amount) FILTER (mcc IN (4722, 5812, 5813, 5814, 7011, 7832, 7996)))::DOUBLE / divisor
            AS wants_spend_ratio
    FROM gaps
    GROUP BY cohort, client_id
), stability AS (
    SELECT cohort, client_id,
        sum(spend)::DOUBLE / count(*) AS monthly_mean,
        stddev_samp(spend::DOUBLE ORDER BY spend) AS monthly_std,
        monthly_std / if(monthly_mean = 0, 1e-6, monthly_mean) AS spending_cv
    FROM cohort_months
    GROUP BY cohort, client_id
), clients AS (
    SELECT *
    FROM cohort_users
    JOIN totals USING (cohort, client_id)
    LEFT JOIN stability USING (cohort, client_id)
), ranked_values AS (
    SELECT cohort, client_id, name,
        (rank() OVER (PARTITION BY cohort, name ORDER BY x)
            + (count(*) OVER (PARTITION BY cohort, name, x) - 1) / 2
        ) / count(*) OVER (PARTITION BY cohort, name) AS share
    FROM (
        SELECT cohort, client_id,
            unnest(['cv', 'wants', 'income', 'debt']) AS name,
            unnest([round(spending_cv, 9), round(wants_spend_ratio, 9), yearly_income, total_debt])
                AS x
        FROM clients
    )
    WHERE x IS NOT NULL
), ranks AS (
    SELECT cohort, client_id,
        max(share) FILTER (name = 'cv') AS cv_rank,
        max(share) FILTER (name = 'wants') AS wants_rank,
        max(share) FILTER (name = 'income') - max(share) FILTER (name = 'debt')
            AS financial_cushion_score
    FROM ranked_values
    GROUP BY ALL
)
SELECT *,
    total_debt / nullif(yearly_income + 1e-6, 0) AS dti_ratio,
    (yearly_income * activity_years - txn_sum) / nullif(yearly_income * activity_years + 1e-6, 0)
        AS estimated_savings_rate,
    if(total_debt = 0, 1, 0) AS is_debt_free,
    if(estimated_savings_rate > 0.25, 1, 0) AS high_savings_behavior,
    1 - (cv_rank + wants_rank) / 2 AS financial_discipline_score,
    greatest(0, 30e0 - current_age) + 1.5e0 * greatest(0, current_age - 60e0) AS age_risk_factor,
    age_risk_factor / (financial_cushion_score + 1) AS age_cushion_interaction
FROM clients JOIN ranks USING (cohort, client_id)
