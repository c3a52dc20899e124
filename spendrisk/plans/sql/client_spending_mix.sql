SELECT client_id, mcc, mcc_description,
    count(*) AS n_transactions, sum(amount)::DOUBLE AS net_spend,
    net_spend / nullif(sum(sum(amount)) OVER own, 0)::DOUBLE AS spend_share,
    (row_number() OVER (own ORDER BY sum(amount) DESC, mcc NULLS LAST))::INTEGER AS spend_rank
FROM clean_transactions LEFT JOIN category_names USING (mcc)
WHERE client_id IS NOT NULL
GROUP BY client_id, mcc, mcc_description
WINDOW own AS (PARTITION BY client_id)
