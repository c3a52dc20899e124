SELECT client_id, month(month)::INTEGER AS month_of_year, count(*) AS n_years,
    avg(spend)::DOUBLE AS mean_spend, mean_spend / nullif(overall, 0) AS seasonal_index
FROM (SELECT *, avg(spend) OVER (PARTITION BY client_id) AS overall FROM client_months)
GROUP BY client_id, month_of_year, overall
