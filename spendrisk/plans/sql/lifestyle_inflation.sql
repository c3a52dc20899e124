WITH aged AS (
    SELECT *, mcc IN (4722, 5812, 5813, 5814, 7011, 7832, 7996) AS is_want,
        date_diff('month', transaction_time, max(transaction_time) OVER ()) AS months_ago
    FROM clean_transactions
    WHERE client_id IS NOT NULL AND transaction_time IS NOT NULL
)
SELECT client_id,
    sum(if(months_ago BETWEEN 12 AND 23, amount, 0))::DOUBLE AS prior_spend,
    sum(if(months_ago < 12, amount, 0))::DOUBLE AS recent_spend,
    sum(if(is_want AND months_ago BETWEEN 12 AND 23, amount, 0))::DOUBLE AS prior_wants,
    sum(if(is_want AND months_ago < 12, amount, 0))::DOUBLE AS recent_wants,
    recent_spend / if(prior_spend > 0, prior_spend, NULL) - 1 AS spend_growth,
    recent_wants / if(prior_wants > 0, prior_wants, NULL) - 1 AS wants_growth,
    coalesce(round(wants_growth, 9) > 0 AND round(wants_growth, 9) > round(spend_growth, 9), false)
        AS inflating
FROM aged
GROUP BY client_id
