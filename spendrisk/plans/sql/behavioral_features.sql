SELECT * EXCLUDE (cohort) FROM cohort_features
