-- The cohorts to compute: only the present one, which has no cut-off date.
SELECT 'all' AS cohort, NULL::DATE AS as_of
