SELECT mcc, listed IS NOT NULL AS listed, mcc_description,
    count(id) AS n_transactions, coalesce(sum(amount), 0)::DOUBLE AS net_amount
FROM (SELECT *, true AS listed FROM category_names) FULL JOIN clean_transactions USING (mcc)
GROUP BY ALL
