-- The dense client-by-month matrix of each cohort, in long form.
SELECT cohort, client_id, month, coalesce(sum(amount), 0) AS spend
FROM (SELECT DISTINCT cohort, client_id FROM cohort_rows WHERE month IS NOT NULL)
JOIN (SELECT DISTINCT cohort, month FROM cohort_rows WHERE month IS NOT NULL) USING (cohort)
LEFT JOIN cohort_rows USING (cohort, client_id, month)
GROUP BY ALL
