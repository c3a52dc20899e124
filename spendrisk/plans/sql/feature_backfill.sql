-- use quarterly_cutoffs for cutoffs
SELECT cohort::DATE AS as_of, * EXCLUDE (cohort) FROM cohort_features
