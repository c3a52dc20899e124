-- Each cohort's active users, with missing money filled in.
SELECT cohort, client_id, current_age,
    coalesce(yearly_income, median(yearly_income) OVER own) AS yearly_income,
    coalesce(total_debt, 0) AS total_debt,
    coalesce(per_capita_income, median(per_capita_income) OVER own) AS per_capita_income,
    latitude, longitude
FROM clean_profiles JOIN (SELECT DISTINCT cohort, client_id FROM cohort_rows) USING (client_id)
WINDOW own AS (PARTITION BY cohort)
