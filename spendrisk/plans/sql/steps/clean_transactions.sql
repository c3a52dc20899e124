-- Every transaction with an exact amount and a time. `money` is null for an unreadable amount.
SELECT id, client_id, mcc, memo, loaded_at, date, amount_text, money,
    coalesce(money, 0) AS amount,
    CASE WHEN strftime(moment, '%Y-%m-%d %H:%M:%S') = date AND date >= '0001' THEN moment END
        AS transaction_time
FROM (
    SELECT * RENAME (amount AS amount_text),
        regexp_replace(replace(amount, '$', ''), '^ +| +$', '', 'g') AS number,
        CASE WHEN regexp_full_match(number, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')
            THEN try_cast(number AS DECIMAL(38, 2))
        END AS money,
        try_strptime(date, '%Y-%m-%d %H:%M:%S') AS moment
    FROM card_transactions
)
