SELECT feature, quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.99) AS p99
FROM feature_values
GROUP BY feature
