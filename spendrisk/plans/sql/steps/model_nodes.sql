-- One row per tree node, with the path length of a client who ends there.
SELECT *,
    depth + CASE WHEN n_samples <= 2 THEN n_samples - 1
        ELSE 2 * (ln(n_samples - 1) + 0.5772156649015329e0) - 2 * (n_samples - 1) / n_samples
    END AS leaf_value
FROM (SELECT model_name, unnest(nodes, recursive := true) FROM models)
