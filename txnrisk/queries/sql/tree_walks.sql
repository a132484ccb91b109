-- Every node that a row of `inputs` (id, model_id, position, value) visits in its model's trees, with the feature
-- that led there and the change in log-odds. The enclosing statement defines `inputs`.
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT
        model_id, boost_round,
        unnest(range(len(node_value))) AS node,
        unnest(split_feature) AS position,
        unnest(split_value) AS threshold,
        unnest(left_child) AS left_child,
        unnest(right_child) AS right_child,
        unnest(node_value) AS node_value
    FROM model_trees
), walk AS (
    SELECT id, nodes.*, NULL::INT AS credited, 0::DOUBLE AS credit
    FROM (SELECT DISTINCT id, model_id FROM inputs) JOIN nodes USING (model_id)
    WHERE node = 0
    UNION ALL
    SELECT walk.id, child.*, walk.position, child.node_value - walk.node_value
    FROM walk
    JOIN inputs USING (id, model_id, position)
    JOIN nodes child ON child.model_id = walk.model_id AND child.boost_round = walk.boost_round
        AND child.node = if(value < walk.threshold, walk.left_child, walk.right_child)
    WHERE walk.left_child <> -1
)
SELECT id, model_id, boost_round, left_child = -1 AS is_leaf, node_value, credited, credit FROM walk
