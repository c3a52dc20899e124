-- Shapley values as an integral per leaf. Four Gauss-Legendre points are exact up to depth 8.
WITH leaves AS (
    SELECT tree_id, node_id AS leaf, depth, leaf_value, n_samples
    FROM model_nodes
    WHERE feature_position IS NULL
), bounds AS (
    SELECT path.tree_id, leaf, path.leaf_value, parent.feature_position,
        product(child.n_samples / parent.n_samples) AS z,
        max(if(child.node_id % 2 = 1, parent.threshold, '-inf'::DOUBLE)) AS above,
        min(if(child.node_id % 2 = 0, parent.threshold, 'inf'::DOUBLE)) AS up_to
    FROM (SELECT *, leaf >> unnest(range(depth))::INTEGER AS node_id FROM leaves) AS path
    JOIN model_nodes AS child ON child.tree_id = path.tree_id AND child.node_id = path.node_id
    JOIN model_nodes AS parent
        ON parent.tree_id = path.tree_id AND parent.node_id = path.node_id // 2
    GROUP BY ALL
), cases AS (
    SELECT client_id, tree_id, leaf,
        sum(if(scaled > above AND scaled <= up_to, 1 << feature_position, 0))::INTEGER AS followed
    FROM model_inputs JOIN bounds USING (feature_position)
    GROUP BY ALL
), factors AS (
    SELECT *, (followed >> feature_position) & 1 AS o, z * (1 - t) + o * t AS factor
    FROM (
        SELECT *,
            unnest([0.06943184420297371e0, 0.33000947820757187e0,
                0.6699905217924281e0, 0.9305681557970262e0]) AS t,
            unnest([0.17392742256872692e0, 0.32607257743127305e0,
                0.32607257743127305e0, 0.17392742256872692e0]) AS w
        FROM (SELECT DISTINCT tree_id, leaf, followed FROM cases) JOIN bounds USING (tree_id, leaf)
    )
), products AS (
    SELECT tree_id, leaf, followed, t, product(factor) AS whole FROM factors GROUP BY ALL
), credits AS (
    SELECT tree_id, leaf, followed, feature_position,
        sum(leaf_value * (o - z) * w * whole / factor) AS credit
    FROM factors JOIN products USING (tree_id, leaf, followed, t)
    GROUP BY ALL
), totals AS (
    SELECT client_id, feature_position, sum(credit) AS credit
    FROM cases JOIN credits USING (tree_id, leaf, followed)
    GROUP BY ALL
), trees AS (
    SELECT sum(leaf_value * n_samples) / sum(n_samples) AS expected FROM leaves GROUP BY tree_id
)
SELECT client_id, feature_position, feature, feature_value,
    coalesce(credit, 0) / (SELECT count(*) FROM trees) AS shap_value,
    (SELECT avg(expected) FROM trees) AS base_value
FROM model_inputs LEFT JOIN totals USING (client_id, feature_position)
