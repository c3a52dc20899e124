SELECT * EXCLUDE (cohort) FROM cohort_users
