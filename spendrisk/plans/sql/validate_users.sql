WITH checked AS (
    SELECT client_id,
        if(client_id IN (SELECT client_id FROM card_transactions), [], ['inactive'])
        || if(yearly_income IS NULL, ['bad_income'], [])
        || if(total_debt IS NULL, ['bad_debt'], [])
        || if(per_capita_income IS NULL, ['bad_per_capita_income'], [])
        || if(current_age IS NULL, ['no_age'], [])
        || CASE
            WHEN latitude IS NULL OR longitude IS NULL THEN ['no_coordinates']
            WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN []
            ELSE ['bad_coordinates']
        END AS problems
    FROM clean_profiles
)
SELECT * FROM checked WHERE len(problems) > 0
