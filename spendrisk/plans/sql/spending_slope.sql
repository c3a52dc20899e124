SELECT client_id, count(*) AS n_months,
    if(n_months > 1, regr_slope(spend, x), NULL) AS slope,
    if(n_months > 1, regr_intercept(spend, x), NULL) AS intercept,
    if(min(spend) < max(spend), corr(spend, x) ** 2, NULL) AS r_squared
FROM (
    SELECT *, date_diff('month', min(month) OVER (PARTITION BY client_id), month) AS x
    FROM monthly_spend
)
GROUP BY client_id
