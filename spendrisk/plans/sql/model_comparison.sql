-- use all_models for models
SELECT client_id, old.raw_score AS current_raw_score, new.raw_score AS candidate_raw_score,
    old.final_score AS current_score, new.final_score AS candidate_score,
    CASE
        WHEN old.decision = new.decision THEN 'same'
        WHEN new.decision = 'REJECT' THEN 'newly_rejected'
        ELSE 'newly_accepted'
    END AS change
FROM assessments AS old JOIN assessments AS new USING (client_id)
WHERE old.model_name = 'current' AND new.model_name = 'candidate'
