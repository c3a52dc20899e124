SELECT id, client_id, transaction_time, amount::DOUBLE AS amount, mcc, mcc_description
FROM clean_transactions LEFT JOIN category_names USING (mcc)
WHERE client_id IN (SELECT id FROM user_profiles)
    AND (transaction_time IS NOT NULL OR date IS NULL OR date = '')
