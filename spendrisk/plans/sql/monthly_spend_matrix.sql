SELECT client_id, list(strftime(month, '%Y-%m') ORDER BY month) AS months,
    list(spend::DOUBLE ORDER BY month) AS spend
FROM cohort_months
GROUP BY client_id
