SELECT risk_band, mcc, mcc_description, count(*) AS n_transactions,
    count(DISTINCT client_id) AS n_clients, sum(amount)::DOUBLE AS net_spend,
    n_clients / band_size AS client_share
FROM clean_transactions
JOIN (SELECT *, count(*) OVER (PARTITION BY risk_band) AS band_size FROM assessments)
    USING (client_id)
LEFT JOIN category_names USING (mcc)
GROUP BY risk_band, mcc, mcc_description, band_size
