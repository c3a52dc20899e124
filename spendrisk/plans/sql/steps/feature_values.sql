-- The behavioural features with one row per cohort, client and feature.
SELECT cohort, client_id, feature, value
FROM (SELECT cohort, client_id, COLUMNS(* EXCLUDE (cohort, client_id))::DOUBLE FROM cohort_features)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (cohort, client_id))))
