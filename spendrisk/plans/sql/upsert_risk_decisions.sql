-- use baseline_and_present_cutoffs for cutoffs
SELECT client_id, later.final_score, later.decision,
    earlier.final_score AS previous_score, earlier.decision AS previous_decision,
    CASE
        WHEN previous_score IS NULL THEN 'inserted'
        WHEN previous_score != later.final_score THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM (SELECT * FROM assessments WHERE cohort = 'all') AS later
LEFT JOIN (SELECT * FROM assessments WHERE cohort = 'baseline') AS earlier USING (client_id)
