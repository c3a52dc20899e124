WITH rescored AS (
    SELECT rule, final_score,
        base_score * (1 - least(discount - worth, 0.75)) AS adjusted,
        round_even(round(least(greatest(adjusted, 5), 95), 9), 0) AS score_without
    FROM (VALUES ('Debt-Free', 0.40e0), ('High Savings', 0.25e0), ('High Discipline', 0.15e0))
        AS rules(rule, worth)
    LEFT JOIN assessments ON list_contains(reasons, rule)
)
SELECT rule, count(final_score) AS n_earned, avg(score_without - final_score) AS mean_points_saved,
    count(*) FILTER (final_score < 70 AND score_without >= 70) AS n_decisions_changed
FROM rescored
GROUP BY rule
