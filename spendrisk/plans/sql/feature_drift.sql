-- use baseline_and_present_cutoffs for cutoffs
WITH placed AS (
    SELECT cohort, feature, round(value, 9) AS x,
        row_number() OVER (PARTITION BY cohort, feature ORDER BY value) AS place,
        count(*) OVER (PARTITION BY cohort, feature) AS n
    FROM feature_values
), bins AS (
    SELECT feature, list(DISTINCT x) AS edges
    FROM placed
    WHERE cohort = 'baseline' AND list_contains([(k * n + 9) // 10 FOR k IN range(1, 10)], place)
    GROUP BY feature
), shares AS (
    SELECT feature, (len(edges) + 1)::INTEGER AS n_bins, len([e FOR e IN edges IF e < x]) AS bin,
        greatest(sum(if(cohort = 'baseline', 1 / n, 0)), 1e-4) AS b,
        greatest(sum(if(cohort = 'all', 1 / n, 0)), 1e-4) AS c
    FROM placed JOIN bins USING (feature)
    GROUP BY ALL
)
SELECT feature, n_bins, sum((c - b) * ln(c / b)) AS psi FROM shares GROUP BY ALL
