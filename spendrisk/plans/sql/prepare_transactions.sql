SELECT id, client_id, transaction_time, amount::DOUBLE AS amount, mcc, mcc_description,
    nullif(memo, '') AS memo
FROM clean_transactions LEFT JOIN category_names USING (mcc)
