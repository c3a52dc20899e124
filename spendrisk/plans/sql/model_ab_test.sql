-- use all_models for models
WITH applicants AS (
    SELECT client_id, arg_min(threshold, request_id) AS threshold,
        sha256('42:' || client_id)[1] <= '7' AS is_current
    FROM request_statuses
    WHERE status = 'ok'
    GROUP BY client_id
), participants AS (
    SELECT is_current, if(is_current, current_score, candidate_score) < threshold AS accepted,
        high_risk
    FROM applicants JOIN model_comparison USING (client_id) LEFT JOIN verdicts USING (client_id)
), outcomes AS (
    SELECT metric, is_current,
        CASE WHEN metric = 'approval' THEN accepted WHEN accepted THEN high_risk END::INT AS outcome
    FROM (VALUES ('approval'), ('high_risk')) AS metrics (metric) LEFT JOIN participants ON true
)
SELECT metric,
    count(outcome) FILTER (is_current) AS n_current,
    count(outcome) FILTER (NOT is_current) AS n_candidate,
    avg(outcome) FILTER (is_current) AS rate_current,
    avg(outcome) FILTER (NOT is_current) AS rate_candidate,
    rate_candidate - rate_current AS difference,
    difference / nullif(sqrt(var_pop(outcome) * (1 / n_current + 1 / n_candidate)), 0) AS z_score
FROM outcomes
GROUP BY metric
