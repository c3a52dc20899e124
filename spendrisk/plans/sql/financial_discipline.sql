SELECT client_id, cv_rank, wants_rank, financial_discipline_score FROM raw_features
