-- use all_models for models
WITH judged AS (
    SELECT model_name, high_risk, final_score >= 70 AS rejected,
        count(*) FILTER (NOT high_risk) OVER (PARTITION BY model_name ORDER BY final_score)
            - count(*) FILTER (NOT high_risk) OVER (PARTITION BY model_name, final_score) / 2
            AS others_beaten
    FROM assessments JOIN verdicts USING (client_id)
)
SELECT model_name, count(high_risk) AS n_labelled,
    count(*) FILTER (high_risk) AS n_high_risk,
    count(*) FILTER (rejected) AS n_rejected,
    count(*) FILTER (high_risk AND rejected) / nullif(n_rejected, 0) AS "precision",
    count(*) FILTER (high_risk AND rejected) / nullif(n_high_risk, 0) AS recall,
    sum(others_beaten) FILTER (high_risk)
        / nullif(n_high_risk * (n_labelled - n_high_risk), 0) AS auc
FROM (SELECT model_name FROM models) LEFT JOIN judged USING (model_name)
GROUP BY model_name
