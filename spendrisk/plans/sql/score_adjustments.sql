SELECT client_id,
    round_even(round(base_score, 9), 0)::INTEGER AS base_score,
    round_even(round(adjusted_score, 9), 0)::INTEGER AS adjusted_score,
    array_to_string(reasons, ', ') AS reasons
FROM assessments
WHERE discount > 0
