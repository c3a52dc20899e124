WITH checked AS (
    SELECT id, client_id, date, amount_text AS amount,
        if(client_id IS NULL, ['no_client'], [])
        || if(client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM user_profiles),
            ['unknown_client'], [])
        || if(money IS NULL, ['bad_amount'], [])
        || if(date IS NULL OR date = '', ['no_date'], [])
        || if(date != '' AND transaction_time IS NULL, ['bad_date'], [])
        || if(mcc IS NULL, ['no_mcc'], [])
        || if(mcc IS NOT NULL AND mcc NOT IN (SELECT mcc FROM category_names), ['unknown_mcc'], [])
        || if(count(*) OVER (PARTITION BY id) > 1, ['repeated_id'], []) AS problems
    FROM clean_transactions
)
SELECT * FROM checked WHERE len(problems) > 0
