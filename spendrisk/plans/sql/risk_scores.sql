SELECT client_id, base_score, discount, adjusted_score, final_score FROM assessments
