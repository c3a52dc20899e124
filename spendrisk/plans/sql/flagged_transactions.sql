SELECT id, client_id, transaction_time, amount::DOUBLE AS amount, mcc, mcc_description,
    CASE
        WHEN mcc IN (5933, 6010, 6011, 6051, 7321) THEN 'distress'
        WHEN mcc IN (7801, 7995) THEN 'gambling'
    END AS signal
FROM clean_transactions LEFT JOIN category_names USING (mcc)
WHERE client_id IS NOT NULL AND signal IS NOT NULL
